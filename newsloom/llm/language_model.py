"""How likely texts are under a hidden Markov model of the corpus.

The model moves between a few latent states, and each state has its own
frequencies of words. The most frequent words are told apart; any other word
counts as one of some hundred classes by its ending, and shares its class's
probability with the others by how often each occurs. Every word of the corpus
is counted for that, whatever their number: frequent ones are sent to the
tasks, all others are joined by a shuffle.

Baum-Welch training goes over all training texts in each round. Every task
adds up the expected uses of words and moves between states in its texts; their
sums over all tasks make the next model. A text's score is its exact
likelihood by the forward recursion, rescaled at each word. Long texts are cut
into pieces that start from every state at once, so they take no longer than
others, and the pieces are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.tables import stored
from newsloom.llm.words import NOT_SPACE, arrow_batch, find_words, span_hash, text_slices

#: On the sample corpora, more rounds add less than 0.01 to the log10 likelihood of a word.
STATES, ROUNDS = 12, 5
#: Words with probabilities of their own, classes of other words, and words whose counts go to every task (16 bytes each).
WORDS, CLASSES, SENT_WORDS = 8_192, 256, 500_000
#: Every word's count is raised by this much, as is that of one unknown word.
EXTRA = 0.1
#: Words that each state is assumed to have seen, in the corpus's proportions.
ASSUMED = 50.0
#: Tokens worked on at a time, and tokens in a row for training and for scoring.
BLOCK_TOKENS, SEGMENT, PIECE = 150_000, 256, 1_024
#: Stands for the end of a text.
END = np.uint64(1)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether the model doesn't learn from a document: a tenth of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 10 == 0, F.lit(False))


def _tokens(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, class, first token of each row)``: the words of each text and its end."""
    words = find_words(offsets, data, NOT_SPACE, lower=True)
    rows = np.arange(len(offsets) - 1)
    token = np.full(len(words.hash) + len(rows), END)
    kind = np.zeros(len(token), np.int32)
    at = np.arange(len(words.hash)) + words.row
    token[at] = words.hash
    ending = span_hash(words.sums, np.maximum(words.end - 2, words.start), words.end)
    kind[at] = (ending % np.uint64(CLASSES)).astype(np.int32)
    return token, kind, words.first + np.arange(len(offsets))


def vocabulary(docs: DataFrame) -> DataFrame:
    """``(token, class, times)`` of every token in the training texts, by the token's hash."""
    def run(batches):
        for batch in batches:
            for _, offsets, data in text_slices(batch.column(0)):
                token, kind, _ = _tokens(offsets, data)
                found, at, times = np.unique(token, return_index=True, return_counts=True)
                yield arrow_batch([found.view(np.int64), kind[at], times], ["token", "class", "times"])

    found = docs.where(~held_out()).select("text").mapInArrow(run, "token long, class int, times long")
    return found.groupBy("token", "class").agg(F.sum("times").alias("times"))


@dataclass
class Lexicon:
    """Counts of frequent tokens in the order of their hashes, and how rarer ones share their classes."""

    token: np.ndarray
    times: np.ndarray
    symbol: np.ndarray     # of tokens told apart; -1 for others
    class_log: np.ndarray  # log10 of each class's total
    uses: np.ndarray       # of every symbol in the corpus
    total: int
    distinct: int

    @property
    def base_log(self) -> float:
        return float(np.log10(self.total + EXTRA * (self.distinct + 1)))


def lexicon(counted: DataFrame, words: int = WORDS, sent: int = SENT_WORDS) -> Lexicon:
    """The lexicon of a stored :func:`vocabulary`. Symbols are the end of text, ``words`` words and the classes."""
    end = F.col("token") == int(END)
    ends = counted.where(end).agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    top = counted.where(~end).orderBy(F.desc("times"), "token").limit(sent).toArrow()
    token, times, kind = (np.concatenate(([x], top.column(c).to_numpy())) for c, x in (
        ("token", int(END)), ("times", ends), ("class", 0)))
    token = token.view(np.uint64)
    symbol = np.where(np.arange(len(token)) <= words, np.arange(len(token)), -1)
    own = symbol >= 0
    by_class = counted.groupBy("class").agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("distinct")).toArrow()
    totals = np.zeros((CLASSES, 2), np.int64)
    totals[by_class.column("class").to_numpy()] = np.stack(
        [by_class.column(c).to_numpy() for c in ("times", "distinct")], 1).reshape(-1, 2)
    total, distinct = totals.sum(0).tolist()
    np.subtract.at(totals, kind[own], np.stack([times[own], times[own] > 0], 1))
    uses = np.zeros(1 + words + CLASSES)
    uses[symbol[own]] = times[own]
    uses[1 + words:] = totals[:, 0]
    order = np.argsort(token)
    return Lexicon(token[order], times[order], symbol[order], np.log10(totals[:, 0] + EXTRA * (totals[:, 1] + 1)),
                   uses, total, distinct)


def encoded(docs: DataFrame, known: Lexicon) -> DataFrame:
    """Every text as symbols, with what its tokens add to the scores.

    Returns ``(row, doc_id, held_out, n_tokens, n_known, base_log, class_log,
    others, symbols)``; ``others`` are the tokens whose counts weren't sent.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)
    names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_log", "class_log", "others", "symbols"]

    def run(batches):
        known = shared.value
        first_class = len(known.uses) - CLASSES
        for batch in batches:
            for first, offsets, data in text_slices(batch.column(3)):
                token, kind, start = _tokens(offsets, data)
                at = np.minimum(np.searchsorted(known.token, token), len(known.token) - 1)
                sent = known.token[at] == token
                symbol = np.where(sent, known.symbol[at], -1)
                rare = symbol < 0
                count_log = np.where(sent, np.log10(known.times[at] + EXTRA), 0.0)
                share_log = np.where(rare, count_log - known.class_log[kind], 0.0)
                symbol = np.where(rare, first_class + kind, symbol).astype(np.uint16)
                rows = len(offsets) - 1
                per_row = lambda values: np.add.reduceat(values, start[:-1])
                cuts = np.concatenate(([0], np.cumsum(~sent)))[start]
                others = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(token[~sent].view(np.int64)))
                spelled = pa.Array.from_buffers(pa.large_binary(), rows, [
                    None, pa.py_buffer((2 * start).astype(np.int64)), pa.py_buffer(symbol)]).cast(pa.binary())
                yield arrow_batch([batch.column(k).slice(first, rows) for k in range(3)] + [
                    np.diff(start), per_row((sent & (known.times[at] > 0)).astype(np.int64)), per_row(count_log), per_row(share_log), others, spelled], names)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", held_out().alias("held_out"), "text")
    return rows.mapInArrow(run, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, "
                                "base_log double, class_log double, others array<long>, symbols binary")


def _blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, row offsets, symbols)`` for runs of rows of about ``BLOCK_TOKENS``."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] // 2
    symbols = np.frombuffer(data, np.uint16)
    first = 0
    while first < len(column):
        last = max(int(np.searchsorted(at, at[first] + BLOCK_TOKENS, "right")) - 1, first + 1)
        yield first, at[first:last + 1] - at[first], symbols[at[first]:at[last]]
        first = last


def _cut(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, row)`` of the pieces of at most ``size`` tokens that the rows are cut into."""
    pieces = -(-np.diff(offsets) // size)
    row = np.repeat(np.arange(len(pieces)), pieces)
    place = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = offsets[row] + place * size
    return start, np.minimum(offsets[row + 1] - start, size), row


@dataclass
class Model:
    """Chances of the first state, of each next state, and of each symbol (row) by state (column)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def forward(self, symbols, start, length, begin, seen=None, scales=None) -> tuple[np.ndarray, np.ndarray]:
        """``(chances of the last state, log likelihood)`` of each piece, the longest first.

        ``begin`` has the chances of each piece's first state. ``seen`` and
        ``scales`` receive the chances of states and the scale at every token.
        """
        ahead, logs, last = begin.copy(), np.zeros(len(start)), np.empty_like(begin)
        open_at = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0))
        for t, n in enumerate(open_at):
            at = start[:n] + t
            now = ahead[:n] * self.emit[symbols[at]]
            scale = now.sum(1)
            now /= scale[:, None]
            logs[:n] += np.log(scale)
            last[:n] = now
            if seen is not None:
                seen[at], scales[at] = now, scale
            ahead[:n] = now @ self.move
        return last, logs

    def expected(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Expected uses of start states, moves and symbols, all in one row."""
        start, length, _ = _cut(offsets, SEGMENT)
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        states = len(self.start)
        seen, scales = np.empty((len(symbols), states)), np.empty(len(symbols))
        self.forward(symbols, start, length, np.tile(self.start, (len(start), 1)), seen, scales)
        after, moves = np.ones((len(start), states)), np.zeros((states, states))
        open_at = np.searchsorted(-length, -np.arange(length[0]))
        for t in range(len(open_at) - 1, 0, -1):
            n = open_at[t]
            at = start[:n] + t
            ahead = self.emit[symbols[at]] * after[:n] / scales[at][:, None]
            moves += seen[at - 1].T @ ahead
            seen[at] *= after[:n]
            after[:n] = ahead @ self.move.T
        seen[start] *= after
        uses = [np.bincount(symbols, by_token, len(self.emit)) for by_token in np.ascontiguousarray(seen.T)]
        return np.concatenate([seen[start].sum(0), (moves * self.move).ravel(), np.stack(uses, 1).ravel()])

    def likelihood(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log10 likelihood of each row, exact whatever its length."""
        states = len(self.start)
        start, length, row = _cut(offsets, PIECE)
        later = np.flatnonzero(start > offsets[row])
        # A row's first piece starts as the model does; later ones start after each state.
        piece = np.concatenate([np.flatnonzero(start == offsets[row]), np.repeat(later, states)])
        begin = np.concatenate([np.tile(self.start, (len(piece) - states * len(later), 1)), np.tile(self.move, (len(later), 1))])
        order = np.argsort(-length[piece], kind="stable")
        last, logs = np.empty_like(begin), np.empty(len(piece))
        last[order], logs[order] = self.forward(symbols, start[piece][order], length[piece][order], begin[order])
        rows = len(offsets) - 1
        state, total = last[:rows], logs[:rows]
        ends, end_logs = last[rows:].reshape(-1, states, states), logs[rows:].reshape(-1, states)
        for k, r in enumerate(row[later]):
            most = end_logs[k].max()
            joined = (state[r] * np.exp(end_logs[k] - most)) @ ends[k]
            total[r] += most + np.log(joined.sum())
            state[r] = joined / joined.sum()
        return total / np.log(10)


def first_model(uses: np.ndarray, states: int = STATES) -> Model:
    """States that last, each with the corpus's word frequencies and a leaning of its own."""
    draw = np.random.default_rng(20240131)
    emit = (uses + EXTRA)[:, None] * np.exp(draw.normal(0, 1, (len(uses), states)))
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return Model(np.full(states, 1 / states), move, emit / emit.sum(0))


def next_model(counts: np.ndarray, uses: np.ndarray, states: int = STATES) -> Model:
    start, move, emit = np.split(counts, [states, states * (states + 1)])
    start, move = start + 1, move.reshape(states, states) + 1
    assumed = (uses + EXTRA) / (uses + EXTRA).sum() * ASSUMED
    emit = emit.reshape(-1, states) + assumed[:, None]
    return Model(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def train(texts: DataFrame, uses: np.ndarray, rounds: int = ROUNDS) -> Model:
    """Baum-Welch training on a stored column of ``symbols``."""
    def count(model: Model) -> np.ndarray:
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def run(batches):
            total = 0.0
            for batch in batches:
                for _, offsets, symbols in _blocks(batch.column(0)):
                    total = total + shared.value.expected(symbols, offsets)
            cells = np.flatnonzero(total)
            yield arrow_batch([cells, np.atleast_1d(total)[cells]], ["cell", "value"])

        sums = texts.select("symbols").mapInArrow(run, "cell long, value double").groupBy("cell").agg(
            F.sum("value").alias("value")).toArrow()
        shared.destroy()
        counts = np.zeros(STATES * (1 + STATES + len(uses)))
        counts[sums.column("cell").to_numpy()] = sums.column("value").to_numpy()
        return counts

    model = first_model(uses)
    for _ in range(rounds):
        model = next_model(count(model), uses)
    return model


def text_likelihood(docs: DataFrame, words: int = WORDS, sent: int = SENT_WORDS, rounds: int = ROUNDS) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every document.

    Tokens are the words between white space, without regard to the case of A
    to Z, and the end of the text. ``score`` is the log10 probability of the
    whole text under the hidden Markov model, ``base_score`` under smoothed
    frequencies of single tokens. ``n_known`` tokens occur in the training
    texts, which have ``train_tokens`` in all.

    Null and empty texts have only an end. Rows may repeat, and documents
    without an id are learnt from. Without any training text every token is
    unknown.
    """
    counted = stored(vocabulary(docs), "vocabulary")
    known = lexicon(counted, words, sent)
    texts = stored(encoded(docs, known), "symbols")
    shared = docs.sparkSession.sparkContext.broadcast(train(texts.where("not held_out"), known.uses, rounds))
    carry = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_log", "class_log"]

    def run(batches):
        for batch in batches:
            for first, offsets, symbols in _blocks(batch.column(len(carry))):
                yield arrow_batch([batch.column(k).slice(first, len(offsets) - 1) for k in range(len(carry))] + [
                    shared.value.likelihood(symbols, offsets)], [*carry, "path_log"])

    kinds = dict(texts.dtypes)
    scored = texts.select(*carry, "symbols").mapInArrow(run, ", ".join(f"{c} {kinds[c]}" for c in carry) + ", path_log double")
    least = int(known.times[known.token != END].min(initial=known.total))
    others = texts.select("row", F.explode("others").alias("token")).join(
        counted.where(F.col("times") <= least).select("token", "times"), "token", "left").groupBy(F.col("row").alias("of")).agg(
            F.count("times").alias("more_known"), F.sum(F.log10(F.coalesce("times", F.lit(0)) + EXTRA)).alias("more_log"))
    more = F.coalesce("more_log", F.lit(0.0))
    return scored.join(others, F.col("row") == F.col("of"), "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("base_log") + more - F.col("n_tokens") * known.base_log).alias("base_score"),
        (F.col("path_log") + F.col("class_log") + more).alias("score"))
