"""Phrase scores against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pixelframe.llm.collocations import collocations


def expected(rows, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", folded):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    out = []
    for lang in totals:
        found = {p[1:]: a for p, a in counts.items() if p[0] == lang and len(p) > 2 and a >= least}
        scored = []
        for p, a in found.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            cuts = [(1000 * a * totals[lang] // (counts[lang, *p[:k]] * counts[lang, *p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), counts[lang, *p[:k]], counts[lang, *p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"known_words": 0}, {"bucket_suffixes": 150}, {"bucket_suffixes": 150, "known_words": 0}])
def test_scores_equal_plain_counting(spark, limits):
    """Also with whole suffixes, and with leading words so common that they are spread over tasks."""
    draw = random.Random(5)
    words = ["of", "The", "the", "sea", "é", "deep-blue", "x"] + [f"rare{i}" for i in range(60)]
    rows = [(draw.choice(["en", "fr", None]), "".join(
        draw.choice(words[:7] if draw.random() < 0.8 else words) + draw.choice([" ", " ", " ", "\t ", ", ", "\n", ". "])
        for _ in range(draw.randint(0, 40)))) for _ in range(300)]
    rows += [("en", "of the deep-blue sea and so on " * 20)] * 3 + [("en", None), ("fr", ""), (None, " .,\n")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "rank int, lang string, text string")
    found = sorted(tuple(r) for r in collocations(docs, least=8, top=40, **limits).collect())
    assert found == expected(rows, 8, 40)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
