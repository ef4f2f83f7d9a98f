"""Relational operators on candles, bars, scores and trades."""
