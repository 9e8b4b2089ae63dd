"""Judge URLs by glob rules on host and path, all rules at once.

The rules are packed into one bit-parallel (Shift-And) automaton of as many 64-bit words as
they need. A task feeds the URLs of an Arrow batch through it side by side, one character
per step, so a further rule costs a few bits of state and no further pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HOST_END = 512
_ONE = np.uint64(1)


@dataclass(frozen=True)
class UrlRule:
    """host fits itself and its subdomains, path fits as a prefix; ``*`` stands for any text in either."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


SITE_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)
#: Hosts of advertising, gambling and link farms, judged where no site rule speaks.
JUNK_HOSTS = (
    UrlRule("*casino*", "", "block"),
    UrlRule("ads-*", "", "block"),
    UrlRule("adult-*", "", "block"),
    UrlRule("*spam*", "", "block"),
)


class RuleAutomaton:
    """Shift-And masks of the rules. Of the rules that fit a URL, the last in `rules` wins."""

    def __init__(self, rules: list[UrlRule]):
        symbols, stars, firsts = [], [], []
        for rule in rules:
            firsts.append(len(symbols))
            symbols.append(-1)
            stars.append(1)  # any subdomain may come before the host
            parts = [(b, 0) for b in b"." + rule.host.encode()] + [(_HOST_END, 0)] + [(b, 256) for b in rule.path.encode()]
            for symbol, base in parts:
                if symbol == ord("*"):
                    stars[-1] |= 2 if base else 1
                else:
                    symbols.append(symbol + base)
                    stars.append(0)
            stars[-1] |= 4  # what follows the path's prefix is free
        self.lasts = np.array([*firsts[1:], len(symbols)]) - 1
        self.words = (len(symbols) + 63) // 64
        self.start = self._mask(np.array(firsts))
        symbols, stars = np.array(symbols), np.array(stars)
        self.step = np.stack([self._mask(np.flatnonzero(symbols == s)) for s in range(_HOST_END + 1)])
        in_host, in_path = self._mask(np.flatnonzero(stars & 5)), self._mask(np.flatnonzero(stars & 6))
        self.stay = np.stack([in_host] * 256 + [in_path] * 256 + [self._mask(np.flatnonzero(stars & 4))])

    def _mask(self, bits: np.ndarray) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        np.bitwise_or.at(mask, bits // 64, _ONE << (bits % 64).astype(np.uint64))
        return mask

    def match(self, stream: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Index of the winning rule for each symbol string in stream, -1 for none."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        begin, lengths = offsets[:-1][order], lengths[order]
        state = np.repeat(self.start[None], len(order), 0)
        final = self._mask(self.lasts)
        live = np.arange(len(order))
        for i in range(int(lengths[0]) if len(lengths) else 0):
            live = live[: np.searchsorted(-lengths[live], -i, "left")]
            symbol, now = stream[begin[live] + i], state[live]
            moved = now << _ONE
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[live] = now = (moved & self.step[symbol]) | (now & self.stay[symbol])
            if i % 64 == 63:  # URLs whose open states are all gone are settled
                live = live[(now & ~final).any(1)]
                if not len(live):
                    break
        winner = np.full(len(order), -1)
        for rule, bit in enumerate(self.lasts):
            winner[order[(state[:, bit // 64] >> np.uint64(bit % 64)) & _ONE == 1]] = rule
        return winner


def _symbol_streams(host: pa.Array, path: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each URL as ``.host``, a mark for the host's end, and its path in a second alphabet."""
    parts = [(b".%b" % h.encode(), p.encode()) for h, p in zip(host.to_pylist(), path.to_pylist(), strict=True)]
    data = np.frombuffer(b"".join(h + b"\0" + p for h, p in parts), np.uint8).astype(np.int16)
    offsets = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(h) + 1 + len(p) for h, p in parts], out=offsets[1:])
    marks = offsets[:-1] + np.array([len(h) for h, _ in parts], np.int64)
    in_path = np.zeros(len(data) + 1, np.int8)
    in_path[marks] += 1
    in_path[offsets[1:]] -= 1
    data += 256 * np.cumsum(in_path[:-1], dtype=np.int16)
    data[marks] = _HOST_END
    return data, offsets


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules: tuple[UrlRule, ...] = SITE_RULES,
               fallback: tuple[UrlRule, ...] = JUNK_HOSTS, default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of each URL, one row per input row.

    The longest of the `rules` that fit decides. Without one, `rule` is null and the
    `fallback` rules decide, else `default`. A null URL or one without ``://`` has an empty
    host and path. Repeated keys and null keys are kept as they are.
    """
    ranked = [*fallback, *sorted(rules, key=lambda r: len(r.text))]
    automaton = RuleAutomaton(ranked)

    @F.arrow_udf("int")
    def winner(host: pa.Array, path: pa.Array) -> pa.Array:
        return pa.array(automaton.match(*_symbol_streams(host, path)), pa.int32())

    part = lambda group: F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    split = pages.select(F.col(key), F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"))
    won = split.withColumn("won", winner("host", "path"))
    look_up = lambda values: F.element_at(F.array(*[F.lit(v).cast("string") for v in values]), F.col("won") + 2)
    texts = [None] + [None] * len(fallback) + [r.text for r in ranked[len(fallback):]]
    return won.select(key, "host", "path", look_up(texts).alias("rule"),
                      look_up([default] + [r.verdict for r in ranked]).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every stored page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
