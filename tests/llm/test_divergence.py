"""Wording of sources against whole-number arithmetic over the same rows."""

import re
from collections import Counter, defaultdict

from rows import documents

from tidewater.llm.source_divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, top):
    """The same report by a plain loop over all terms and sources."""
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        holders[lang or ""].update(set(words))
    out = set()
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= 3]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        whole = sum(groups.values(), Counter())

        def share(count, term):
            return 1 + 10**9 * (count[term] + 1) // (sum(count[t] for t in kept) + len(kept))

        gap = lambda p, q: (p - q) ** 2 // q
        for source, own in groups.items():
            pairs = [(-sum(gap(share(own, t), share(c, t)) for t in kept), s) for s, c in groups.items() if s != source]
            terms = [(-gap(p, q), t) for t in kept if own[t] and (p := share(own, t)) > (q := share(whole, t))]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, source, part, item, -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


def test_sources_are_compared_as_in_a_plain_loop(spark):
    # Made-up rows: a language with one source, one whose source has no words, one without kept terms.
    more = [("de", "x", "Haus und Hof, haus"), ("de", "x", "haus UND"), ("de", "x", "Haus und"), ("de", "y", "123 . !"), ("it", "p", "uno"), ("it", "q", None)]
    extra = spark.createDataFrame(more, "lang string, source string, text string")
    docs = documents(spark).select("lang", "source", "text", "score").unionByName(extra, allowMissingColumns=True)
    rows = [(r["lang"], r["source"], r["text"]) for r in docs.collect()]
    # A small limit makes tasks pass their counts on several times.
    got = [tuple(r) for r in source_divergence(docs, top=20, limit=50).collect()]
    want = expected(rows, 20)
    assert len(got) == len(want) and set(got) == want
    assert {("it", "p", "pair", "q", 0, 1), ("de", "y", "pair", "x")} & {g if g[0] == "it" else g[:4] for g in got}


def test_no_rows_without_documents(spark):
    assert source_divergence(documents(spark).limit(0)).count() == 0
