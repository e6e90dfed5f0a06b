"""Small document tables made up for the tests, with copies, odd rows and invented credentials."""

import random

WORDS = [a + b for a in ("ba", "co", "di", "fu", "ge", "ha", "lo", "mi") for b in ("na", "pe", "ri", "so", "tu", "vex", "ly", "zo")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_documents():
    """(doc_id, text): exact and near copies, shared passages, null and empty texts, a long text and a null id."""
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    passage = prose(2, 40)
    rows = [(1, base), (2, base), (3, " ".join(near)), (4, prose(3, 30) + " " + passage), (5, passage + "\n" + prose(4, 25)),
            (6, None), (7, ""), (8, " \n\t"), (9, "two words"), (10, "two words"), (11, prose(5, 6000)), (12, prose(6, 12) + " é ß\x1c"),
            (None, base), (13, base.upper())]
    return rows + [rows[0]]
