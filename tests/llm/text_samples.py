"""Small made-up texts for the tests of this folder."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [f"{a}{b}" for a in ("ka", "lo", "mi", "ren", "su", "ta", "vel", "zor") for b in ("", "ba", "din", "fo", "gra", "lim", "nus", "pex")]


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(VOCABULARY) for _ in range(n)]


def smallest_linked(ids: list, links: list[tuple]) -> dict:
    """Smallest id of each id's component, by repeated merging."""
    label = {x: x for x in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label
