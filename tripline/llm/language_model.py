"""Log-probabilities of texts by a log-bilinear neural model, with a unigram model beside it.

The neural model predicts symbols: each of the most frequent words is one,
and all other words are grouped by their last two bytes.  A word of a group
gets the group's probability times its share of the group's corpus counts.
The number of words with a symbol of their own grows with the cube root of
the training tokens, so that their vectors always fit in memory.  The vectors
are trained in numpy by noise-contrastive estimation on the counts of
neighbouring symbols over the whole training corpus, one block of preceding
symbols at a time.  Matrix products of such blocks give the normalisers.
"""

from __future__ import annotations

import math
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.storage import stored
from tripline.llm.text import words

#: The token at the end of each text, which is also what stands before its first word.
END = b""
#: A word with at least this share of all training tokens is kept in memory; there can be no more than 1 / share of them.
FREQUENT_SHARE = 1e-6
#: Distinct words or pairs that a task counts before it passes the counts on.
COUNTED = 1_000_000
PRIOR = 100
#: Words with a symbol of their own, for each unit of the cube root of the training tokens.
OWN_WORDS = 8
#: Pairs of symbols that training and normalising look at together.
BLOCK_PAIRS = 1_000_000
#: Tokens whose pairs a task holds before it counts them.
COUNTED_TOKENS = 4_000_000


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """(word, n) over all texts: how often each word occurs, and each text's end."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                seen.update(words(text))
            seen[END] += len(frame)
            if len(seen) > COUNTED:
                yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                seen.clear()
        if seen:
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words with their counts, most frequent first; the first ones and the end have a symbol of their own."""

    index: dict[bytes, int]
    counts: np.ndarray
    symbols: np.ndarray
    endings: dict[bytes, int]
    totals: np.ndarray  # by symbol: its tokens in training
    masses: np.ndarray  # by symbol: its words' counts, each plus a half, and a half for unseen words of a group
    tokens: int
    types: int

    def encode(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Index of each token, or -1, and symbol of each token."""
        at = np.fromiter((self.index.get(t, -1) for t in tokens), np.int64, len(tokens))
        symbols = self.symbols[at]
        for k in np.flatnonzero(at < 0).tolist():
            symbols[k] = self.endings.get(tokens[k][-2:], 0)
        return at, symbols


def vocabulary(counts: DataFrame, groups: int) -> Vocabulary:
    """counts: a stored table of (word, n)."""
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") >= tokens * FREQUENT_SHARE).toPandas()
    frequent = pd.concat([frequent, pd.DataFrame({"word": [END], "n": [0]})]).astype({"n": "int64"})
    frequent["word"] = frequent["word"].map(bytes)
    frequent = frequent.groupby("word", as_index=False)["n"].sum().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    index = {w: k for k, w in enumerate(frequent["word"])}
    single = [w for w in frequent["word"][:math.ceil(OWN_WORDS * float(tokens) ** (1 / 3))] if w != END] + [END]

    ending = F.substring("word", -2, 2).alias("ending")
    masses = {bytes(e): (total, n) for e, total, n in counts.groupBy(ending).agg(F.sum("n"), F.count("*")).collect()}  # at most 65,793 rows
    for w in single:
        total, n = masses.get(w[-2:], (0, 0))
        if n:
            masses[w[-2:]] = total - int(frequent["n"][index[w]]), n - 1
    grouped = sorted((e for e in masses if masses[e][1] > 0), key=lambda e: (-masses[e][0], e))[:groups]
    endings = {e: k + 1 for k, e in enumerate(grouped)}  # symbol 0 has all other words
    sizes = np.full(1 + len(grouped) + len(single), 0.5)
    totals = np.zeros(len(sizes))
    for e, (total, n) in masses.items():
        sizes[endings.get(e, 0)] += total + 0.5 * n
        totals[endings.get(e, 0)] += total
    symbols = np.array([endings.get(w[-2:], 0) for w in index] + [0])
    for k, w in enumerate(single, 1 + len(grouped)):
        symbols[index[w]], totals[k], sizes[k] = k, frequent["n"][index[w]], frequent["n"][index[w]] + 0.5
    return Vocabulary(index, frequent["n"].to_numpy(np.float64), symbols, endings, totals, sizes, tokens, types)


def neighbours(docs: DataFrame, text_col: str, known: Vocabulary) -> DataFrame:
    """(context, symbol, n): how often each symbol follows each other one, over all texts."""
    size, end = len(known.totals), known.symbols[known.index[END]]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[np.ndarray] = []
        for frame in frames:
            for text in frame["text"]:
                symbols = known.encode([*words(text), END])[1]
                found.append(np.append(end, symbols[:-1]) * size + symbols)
            if sum(map(len, found)) > COUNTED_TOKENS:
                yield counted(found)
                found = []
        if found:
            yield counted(found)

    def counted(found: list[np.ndarray]) -> pd.DataFrame:
        pairs, n = np.unique(np.concatenate(found), return_counts=True)
        return pd.DataFrame({"pair": pairs, "n": n})

    found = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return found.select(F.floor(F.col("pair") / size).cast("int").alias("context"), (F.col("pair") % size).cast("int").alias("symbol"), "n")


@dataclass
class Bilinear:
    """The log-probability (base e) of w after u is before[u] . after[w] + bias[w] - norms[u]."""

    before: np.ndarray
    after: np.ndarray
    bias: np.ndarray
    norms: np.ndarray

    def logs(self, contexts: np.ndarray, symbols: np.ndarray) -> float:
        """The sum over pairs of a symbol and the one before it."""
        total = 0.0
        for at in range(0, len(symbols), 1 << 16):
            u, w = contexts[at:at + (1 << 16)], symbols[at:at + (1 << 16)]
            total += float((np.einsum("ij,ij->i", self.before[u], self.after[w]) + self.bias[w] - self.norms[u]).sum(dtype=np.float64))
        return total


def block_count(size: int) -> int:
    """Blocks of contexts for `size` symbols; block k has the contexts k, k + blocks, and so on."""
    return -(-size * size // BLOCK_PAIRS)


def train(pairs: Callable[[int], np.ndarray], totals: np.ndarray, width: int = 48, noise: int = 20, rate: float = 0.03, seed: int = 5) -> Bilinear:
    """The model of which symbol follows which.

    pairs: gives the counts of one block, with a row for each of its contexts
    and a column for each symbol.  totals: tokens of each symbol.  The score
    of w after u is (C r_u) r_w + b_w.  Noise-contrastive estimation tells the
    pairs of the corpus from pairs whose second symbol is noise, `noise` for
    each true one; both are summed over all pairs of a block.  Each symbol is
    taken to precede PRIOR more tokens in their overall shares, so that rare
    ones say little.
    """
    size, random = len(totals), np.random.default_rng(seed)
    blocks = block_count(size)
    steps = 120 + 30 * blocks
    follows = ((totals + 0.5) / (totals.sum() + 0.5 * size)).astype(np.float32)
    every = (totals.sum() + PRIOR * size) / blocks
    weights = [random.normal(0, 0.1, (size, width)), np.eye(width), np.log(follows)]  # r, C, b
    weights = [w.astype(np.float32) for w in weights]
    offset = np.log(noise * follows)
    means, squares = [0 * w for w in weights], [0 * w for w in weights]
    for step in range(1, steps + 1):
        r, c, b = weights
        block = slice(step % blocks, None, blocks)
        true = (pairs(step % blocks) + PRIOR * follows) / np.float32(every)
        false = (noise * (totals[block, None] + PRIOR) / every).astype(np.float32) * follows
        before = r[block] @ c
        likely = 1 / (1 + np.exp(offset - b - before @ r.T))
        change = true - (true + false) * likely
        by_context = change @ r
        slopes = [change.T @ before, r[block].T @ by_context, change.sum(0)]
        slopes[0][block] += by_context @ c.T
        for k, slope in enumerate(slopes):
            means[k] = 0.9 * means[k] + 0.1 * slope
            squares[k] = 0.99 * squares[k] + 0.01 * slope**2
            scale = np.float32(rate * min(1, 2 - 2 * step / steps))
            weights[k] = weights[k] + scale * means[k] / np.float32(1 - 0.9**step) / (np.sqrt(squares[k] / np.float32(1 - 0.99**step)) + np.float32(1e-9))
    r, c, b = weights
    before, norms = r @ c, np.zeros(size, np.float32)
    for k in range(blocks):
        scores = before[k::blocks] @ r.T + b
        most = scores.max(1)
        norms[k::blocks] = most + np.log(np.exp(scores - most[:, None]).sum(1, dtype=np.float64))
    return Bilinear(before, r, b, norms)


def trained(docs: DataFrame, text_col: str, known: Vocabulary) -> Bilinear:
    """The model of all texts; each block of pair counts is fetched once, and one is in memory at a time.

    Training looks at every block many times in turn, so they wait in local
    files in between.
    """
    size = len(known.totals)
    blocks = block_count(size)
    pairs = stored(neighbours(docs, text_col, known).withColumn("block", F.col("context") % blocks).repartitionByRange("block").sortWithinPartitions("block"), "pairs")

    place = (F.floor(F.col("context") / blocks) * size + F.col("symbol")).cast("int").alias("place")

    with tempfile.TemporaryDirectory() as folder:
        for k in range(blocks):
            found = pairs.where(F.col("block") == k).select(place, F.col("n").cast("float").alias("n")).toArrow()
            np.savez(f"{folder}/{k}", places=found["place"].to_numpy(), n=found["n"].to_numpy())

        def block(k: int) -> np.ndarray:
            matrix = np.zeros((len(range(k, size, blocks)), size), np.float32)
            with np.load(f"{folder}/{k}.npz") as found:
                matrix.ravel()[found["places"]] = found["n"]
            return matrix

        return train(block, known.totals)


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: int = 254) -> DataFrame:
    """Log-probabilities (base 10) of all texts in docs, learned from all texts in training.

    Tokens are the words, A-Z lower-cased, and one end.  Returns for each row
    (id_col, n_tokens, n_known, train_tokens, base_score, score): n_known
    tokens occur in training; base_score is that of single tokens with half a
    count added to each known one and to one unknown; score is the neural
    model's.  Null texts count as empty, repeated and null ids are kept, and
    with no training text all tokens are unknown.
    """
    counts = stored(word_counts(training, text_col), "words")
    known = vocabulary(counts, groups)
    model = trained(training, text_col, known)
    all_tokens = math.log10(known.tokens + 0.5 * (known.types + 1))
    word_logs = np.append(np.log10(known.counts + 0.5), math.log10(0.5))  # the last one is for words that aren't kept
    shares = np.log10(known.masses)
    end = known.symbols[known.index[END]]

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                tokens = [*words(text), END]
                at, symbols = known.encode(tokens)
                logs = word_logs[at].sum()
                rare = Counter(tokens[k] for k in np.flatnonzero(at < 0).tolist())
                rows.append((len(tokens), int((known.counts[at[at >= 0]] > 0).sum()), logs - len(tokens) * all_tokens,
                             logs - shares[symbols].sum() + model.logs(np.append(end, symbols[:-1]), symbols) / math.log(10),
                             list(rare), list(rare.values())))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score", "rare", "times"]).assign(id=frame["id"].astype("Int64"))

    fields = "id long, n_tokens long, n_known long, base_score double, score double, rare array<binary>, times array<int>"
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scored = stored(texts.mapInPandas(score, fields).withColumn("row", F.monotonically_increasing_id()), "scores")
    # words that aren't kept were taken as unknown; those that training has are now given their counts
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("word"), "r.times")
    seen = counts.where(F.col("n") < known.tokens * FREQUENT_SHARE)
    gains = rare.join(seen, "word").groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(2 * F.col("n") + 1)).alias("gain"))
    more, gain = F.coalesce("more", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return scored.drop("rare", "times").join(gains, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + gain).alias("base_score"), (F.col("score") + gain).alias("score"))
