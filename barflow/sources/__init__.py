"""Readers and decoders for the stored inputs, and the writers of outputs."""
