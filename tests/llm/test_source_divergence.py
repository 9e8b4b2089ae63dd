"""Divergence of sources against a count of every term in every group."""

import random
import re
from collections import Counter, defaultdict

from featurelab.llm.source_divergence import frequent_terms, source_divergence


def _expected(rows, min_documents, top):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(fold))
        groups[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    result = set()
    divergence = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, counts in documents.items():
        kept = [t for t, n in counts.items() if n >= min_documents]
        own = {s: c for (of, s), c in groups.items() if of == lang}
        share = {}
        for s, c in [*own.items(), (None, sum(own.values(), Counter()))]:
            total = sum(c[t] for t in kept)
            share[s] = {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}
        for s, c in own.items():
            pairs = [(-sum(divergence(share[s][t], share[o][t]) for t in kept), o.encode()) for o in own if o != s]
            terms = [(-divergence(share[s][t], share[None][t]), t.encode()) for t in kept if c[t] and share[s][t] > share[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return result


def test_divergence_equals_a_full_count(documents):
    rng = random.Random(4)
    words = ["a", "Ab", "abc", "abcd", "abcde", "abcdefgh", "abcdefghi", "ÄPFEL", "äpfel", "日本語", "o'neil", "x" * 70, "x" * 69 + "y", "n0t", "É t"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 12))), rng.choice(["en", "fr", None, ""]), rng.choice(["a", "b", "ç", None])) for i in range(150)]
    rows += [rows[0], rows[0], (None, None, "en", "a"), (7, "", "de", "only"), (8, "rare words", "it", "x"), (9, None, "it", "y")]
    table = documents(*rows).withColumnRenamed("doc_id", "term")
    found = source_divergence(table, min_documents=10, top=3).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _expected(rows, 10, 3)


def test_terms_with_a_common_prefix_are_told_apart(documents):
    rows = [(i, f"prefixprefix{i} prefixprefix") for i in range(12)]
    kept = frequent_terms(documents(*rows).selectExpr("lang", "source", "cast(text as binary) text"), 12).collect()
    assert [(r["term"], r["occurrences"]) for r in kept] == [("prefixprefix", 24)]


def test_empty_table(documents):
    assert source_divergence(documents((1, "a")).limit(0)).collect() == []
