"""Groups of near-duplicates against all pairs. The texts are made up for the tests."""

import random

from barflow.llm.near_duplicates import near_duplicate_groups


def test_matches_all_pairs(docs_of):
    random.seed(5)
    texts = [None, "", "one", "ONE", "two words"]
    for _ in range(8):
        words = [str(random.randrange(10_000)) for _ in range(200)]
        texts += [" ".join(words)] * 2
        for edits in (1, 3, 30):
            copy = list(words)
            for place in random.sample(range(200), edits):
                copy[place] = "edit"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for a, left in enumerate(sets):
        for b, right in enumerate(sets[:a]):
            if left and right and 100 * len(left & right) >= 85 * len(left | right):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicate_groups(docs_of(texts), shingle_words=3, percent=85).orderBy("doc_id").collect()
    assert [r["component_id"] for r in found] == group
    assert [r["n_shingles"] for r in found] == [len(s) for s in sets]
    assert [r["kept"] for r in found] == [i == g for i, g in enumerate(group)]
