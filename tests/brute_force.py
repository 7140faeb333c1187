"""Brute-force Python versions of the scorer and the glossary backend, for tests."""

import regex

TOKEN = regex.compile(r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?|[.,;:!?]")


def score_text(text, terms, negators, intensifiers):
    if text is None:
        return None, None
    toks = TOKEN.findall(text.lower())
    n = pol = subj = 0
    for i, t in enumerate(toks):
        if t not in terms:
            continue
        p1 = toks[i - 1] if i >= 1 else None
        p2 = toks[i - 2] if i >= 2 else None
        m = intensifiers.get(p1, 100)
        neg = p1 in negators or (p1 in intensifiers and p2 in negators)
        pm, sm = terms[t]
        pol += max(-100000, min(100000, pm * m)) * (-50 if neg else 100)
        subj += min(sm * m, 100000)
        n += 1
    if n == 0:
        return 0.0, 0.0
    return pol / (n * 10_000_000), subj / (n * 100_000)


def glossary_render(language, text, entries):
    if text is None:
        return None
    toks = TOKEN.findall(text)
    if not toks or not any((language, t) in entries for t in toks):
        return None
    return " ".join(entries.get((language, t), t) for t in toks)
