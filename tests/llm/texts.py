"""Small made-up documents with odd rows, shared by the tests of this folder."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, h long"


def documents(n: int = 60, seed: int = 1) -> list[tuple]:
    """Prose of random syllables with copies, shared passages, edits and odd rows. The last
    two columns clash with names that jobs use inside."""
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha ü é ñ".split()
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    vocabulary = [word() for _ in range(300)]
    prose = lambda k: " ".join(rng.choices(vocabulary, k=k))
    shared = prose(60)
    texts = []
    for i in range(n):
        kind = i % 6
        if kind == 1 and i > 6:
            texts.append(texts[rng.randrange(len(texts))])
        elif kind == 2:
            texts.append(f"{prose(rng.randint(0, 40))}\n{shared}\n{prose(rng.randint(0, 40))}")
        elif kind == 3 and i > 6:
            words = (texts[i - 3] or "").split(" ")
            words[len(words) // 2] = word()
            texts.append(" ".join(words))
        elif kind == 4:
            line = prose(8)
            texts.append(f"{line}\n{line}\t{prose(30)}\r\n\n{line}")
        else:
            texts.append(prose(rng.randint(1, 200)))
    texts += [None, "", " \t\n", "the", "a b c", "a a a a", "a " * 50, "x" * 5000, "\x1c \x85   　 🙂 é 123 4567 !!", "\n\n", prose(5000), "don't we'll   stop\n\n  now "]
    sources = ["web", "books", "ß", None, "web", "web"]
    return [(i * 7 % 1009, t, "en", sources[i % 6], len(t or ""), str(i), i) for i, t in enumerate(texts)]
