"""Scores of texts under a hidden Markov language model.

The model's states emit word classes (a word's ending, hashed), and a class emits its words
in proportion to their counts. The states learn what goes together, such as the endings of
one language, from all training documents by the Baum-Welch algorithm: tasks compute
expected counts for their documents, Spark adds them up, and the sums are the next model. A
text's score is its exact probability, by the scaled forward recursion over the whole text.

Word counts of the corpus travel in packed form between buckets of documents and owners of
the word space (see ``exchange``), so no task needs the whole vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import exchange as X
from bizlens.llm.hashing import Words, mix, slices, tally, words

CLASSES = 4096  # class 0 is the end of a text
STATES = 6
SEGMENT = 64
LOG10 = np.log(10)


def _keys(w: Words) -> np.ndarray:
    """Word hashes whose lowest bits are the word's class: a hash of its last two bytes."""
    if not len(w.starts):
        return np.zeros(0, np.uint64)
    last, before = w.data[w.ends - 1], w.data[np.maximum(w.ends - 2, w.starts)]
    ending = mix(last.astype(np.uint64) << np.uint64(8) | before) % np.uint64(CLASSES - 1) + np.uint64(1)
    return (w.hashes & ~np.uint64(CLASSES - 1)) | ending


def _start() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First state, transitions and emissions before training; states tend to stay."""
    random = np.random.Generator(np.random.PCG64(11))
    emit = np.exp(random.normal(0, 1, (STATES, CLASSES)))
    move = np.full((STATES, STATES), 0.1 / (STATES - 1))
    np.fill_diagonal(move, 0.9)
    return np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=1, keepdims=True)


class Pieces:
    """Texts cut into pieces of ``SEGMENT`` words, so that long ones take no more steps.

    Nothing is lost at the cuts. What a whole piece does to the state is a small matrix;
    multiplying these along a text gives each piece the state's distribution before it, and
    how likely all words after it are from each state. Within a piece, the usual recursions
    start from there, and give what they would give over the whole text.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, model: tuple):
        self.first, self.move, self.emit = model
        self.symbols, count = symbols, -(-lengths // SEGMENT)
        self.head = np.cumsum(count) - count  # each text's first piece
        self.text = np.repeat(np.arange(len(lengths)), count)
        number = np.arange(len(self.text)) - self.head[self.text]
        begin = (np.cumsum(lengths) - lengths)[self.text] + number * SEGMENT
        size = np.minimum(SEGMENT, lengths[self.text] - number * SEGMENT)
        self.order = np.argsort(-size, kind="stable")
        self.begin, size = begin[self.order], size[self.order]
        self.live = np.searchsorted(-size, -np.arange(SEGMENT + 1), side="left")  # pieces longer than t

        self.before = np.repeat(self.first[:, None], len(begin), axis=1)
        self.later = np.ones_like(self.before)  # up to a factor for each piece
        across = self._across(count)
        for k in range(int(count.max(initial=0)) - 1):
            at = self.head[count > k + 1] + k
            after = np.einsum("in,ijn->jn", self.before[:, at], across[..., at])
            self.before[:, at + 1] = after / after.sum(axis=0)
        for k in range(int(count.max(initial=0)) - 1, 0, -1):
            at = self.head[count > k] + k
            later = np.einsum("ijn,jn->in", across[..., at], self.later[:, at])
            self.later[:, at - 1] = later / later.sum(axis=0)

    def _across(self, count: np.ndarray) -> np.ndarray:
        """From each state before a piece to each state after it, up to a factor; only for
        texts of several pieces."""
        states = len(self.first)
        out = np.ones((states, states, len(self.order)))
        several = (count > 1)[self.text[self.order]]
        begin, live = self.begin[several], np.append(0, np.cumsum(several))[self.live]
        if not len(begin):
            return out
        held = np.repeat(np.eye(states)[..., None], len(begin), axis=2)
        for t in range(SEGMENT):
            n = live[t]
            if not n:
                break
            step = np.matmul(self.move.T, held[..., :n] * self.emit.take(self.symbols[begin[:n] + t], axis=1))
            held[..., :n] = step / step.max(axis=(0, 1)) if t % 8 == 7 else step
        out[..., self.order[several]] = held / held.max(axis=(0, 1))
        return out

    def forward(self):
        """For each step, the scaled state probabilities of the pieces that reach it, and their scales."""
        alpha = self.before[:, self.order]
        for t, n in enumerate(self.live[:-1].tolist()):
            if not n:
                break
            alpha = (self.move.T @ alpha[:, :n] if t else alpha) * self.emit.take(self.symbols[self.begin[:n] + t], axis=1)
            scale = alpha.sum(axis=0)
            alpha = alpha / scale
            yield alpha, scale


def expected_counts(symbols: np.ndarray, lengths: np.ndarray, model: tuple) -> tuple:
    """Baum-Welch counts of whole texts: first states, transitions and emissions."""
    p, (first, move, emit) = Pieces(symbols, lengths, model), model
    steps = list(p.forward())
    moves, emits = np.zeros_like(move), np.zeros_like(emit)
    beta, ends = move @ p.later[:, p.order], np.empty_like(p.before)
    for t in range(len(steps) - 1, -1, -1):
        (alpha, scale), n, stay = steps[t], p.live[t], p.live[t + 1]
        ends[:, p.order[stay:n]] = alpha[:, stay:]
        beta[:, stay:n] /= (alpha[:, stay:] * beta[:, stay:n]).sum(axis=0)  # pieces that end here
        seen, gamma = symbols[p.begin[:n] + t], alpha * beta[:, :n]
        for s in range(len(first)):
            emits[s] += np.bincount(seen, gamma[s], emit.shape[1])
        ahead = emit.take(seen, axis=1) * beta[:, :n] / scale
        if t:
            moves += move * (steps[t - 1][0][:, :n] @ ahead.T)
            beta[:, :n] = move @ ahead
    opening = np.isin(p.order, p.head)
    moves += move * (ends[:, p.order[~opening] - 1] @ ahead[:, ~opening].T)  # from one piece to the next
    return gamma[:, opening].sum(axis=1), moves, emits


def log_likelihoods(symbols: np.ndarray, lengths: np.ndarray, model: tuple) -> np.ndarray:
    """The exact natural-log probability of each text's classes."""
    p = Pieces(symbols, lengths, model)
    total = np.zeros(len(p.order))
    for alpha, scale in p.forward():
        total[:len(scale)] += np.log(scale)
    return np.bincount(p.text[p.order], total, len(lengths))


def score(docs: DataFrame, training: Column, rounds: int = 4) -> DataFrame:
    """Log10 probabilities of all texts under a model learned from some of them.

    ``docs`` needs ``doc_id`` and ``text``; ``training`` is a condition on ``doc_id`` (null
    means no). Returns one row for each input row: doc_id, trained, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (single words, add-one) and score. Words are
    split at white space and A-Z folded; each text has an end token, an empty or null text
    nothing else. Without training documents every word is unknown.
    """
    text, buckets = X.in_buckets(docs)
    text = text.withColumn("trained", F.coalesce(training, F.lit(False)))
    owners, by_bucket = X.owners_for(buckets), text.groupBy("bucket")

    def send(table: pa.Table) -> pa.Table:
        """Each word of the bucket once, with its count in training documents."""
        column, trained, seen, others = table.column("text").combine_chunks(), np.asarray(table.column("trained")), [], []
        for a, b in slices(column):
            w = words(column[a:b], lower=True)
            keys, own = _keys(w), np.repeat(trained[a:b], np.diff(w.first))
            seen.append(keys[own])
            others.append(tally(keys[~own])[0])
        keys, counts = tally(np.concatenate(seen))
        rest, _ = tally(np.concatenate(others))
        rest = rest[~X.found(rest, keys)]
        return X.ask(X.bucket_of(table), owners, np.concatenate([keys, rest]),
                     np.concatenate([counts, np.zeros(len(rest), np.uint32)]))

    def total(rows: pa.Table) -> pa.Table:
        """Word counts for each bucket; and one row with the tokens and words of each class,
        marked by owner 1, which goes to any bucket."""
        sent = X.unpack(rows, np.uint32)
        every = np.concatenate([k for k, _ in sent])
        order = np.argsort(every)
        ranked = every[order]
        cuts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        sums = np.add.reduceat(np.concatenate([n for _, n in sent]).astype(np.int64)[order], cuts)
        keys, sums = ranked[cuts][sums > 0], sums[sums > 0]
        kind = (keys & np.uint64(CLASSES - 1)).astype(np.int64)
        shares = np.concatenate([np.bincount(kind, sums, CLASSES), np.bincount(kind, minlength=CLASSES)])
        replies = []
        for own, _ in sent:
            known = own[X.found(own, keys)]
            replies.append((known.tobytes(), sums[np.searchsorted(keys, known)].astype(np.uint32).tobytes()))
        replies.append((b"", shares.astype(np.float64).tobytes()))
        return pa.table([pa.array(rows.column("bucket").to_pylist() + rows.column("bucket").to_pylist()[:1], pa.int32()),
                         pa.array([0] * (len(replies) - 1) + [1], pa.int32()),
                         pa.array([k for k, _ in replies], pa.binary()),
                         pa.array([n for _, n in replies], pa.binary())], schema=X.ASK_SCHEMA)

    counts = by_bucket.applyInArrow(send, X.ASK).groupBy("owner").applyInArrow(total, X.ASK)

    def classify(table: pa.Table, replies: pa.Table) -> pa.Table:
        """Each text's classes and the sums of its words' counts; class totals pass through
        as rows with -1 tokens."""
        totals = np.asarray(replies.column("owner")) == 1
        known, known_counts = X.merged(replies.filter(pa.array(~totals)), np.uint32)
        column, out = table.column("text").combine_chunks(), []
        for a, b in slices(column):
            w = words(column[a:b], lower=True)
            keys = _keys(w)
            count = np.zeros(len(keys))
            there = X.found(keys, known)
            count[there] = known_counts[np.searchsorted(known, keys[there])]
            kind = (keys & np.uint64(CLASSES - 1)).astype("<u2")
            sums = [np.append(0, np.cumsum(v)) for v in
                    (np.log10(count + 1), count > 0)]
            single, seen = (s[w.first[1:]] - s[w.first[:-1]] for s in sums)
            for i, (s, e) in enumerate(zip(w.first[:-1].tolist(), w.first[1:].tolist())):
                tokens = e - s + 1
                out.append((np.append(kind[s:e], 0).astype("<u2").tobytes(), tokens, int(seen[i]), float(single[i])))
        out += [(n, -1, 0, 0.0) for n in replies.filter(pa.array(totals)).column("numbers").to_pylist()]
        types, more = (pa.binary(), pa.int64(), pa.int64(), pa.float64()), [None] * int(totals.sum())
        return pa.table([pa.array(table.column("doc_id").to_pylist() + more, pa.int64()),
                         pa.array(table.column("trained").to_pylist() + more, pa.bool_()),
                         *(pa.array(c, t) for c, t in zip(zip(*out), types))],
                        names=["doc_id", "trained", "classes", "n_tokens", "n_known", "counted"])

    classed = by_bucket.cogroup(counts.groupBy("bucket")).applyInArrow(
        classify, "doc_id long, trained boolean, classes binary, n_tokens long, n_known long, "
                  "counted double").checkpoint()
    shares = np.zeros(2 * CLASSES)
    for row in classed.where("n_tokens = -1").select("classes").toLocalIterator():  # one for each owner
        shares += np.frombuffer(row.classes)
    classed = classed.where("n_tokens > 0")
    ends = classed.where("trained").count()
    n_train, vocabulary = int(shares[:CLASSES].sum()) + ends, int(shares[CLASSES:].sum()) + (ends > 0)
    room = np.log10(shares[:CLASSES] + shares[CLASSES:] + 1)  # one place for all unknown words
    room[0] = np.log10(ends + 1)  # the end is the only word of its class
    base_room = np.log10(n_train + vocabulary + 1)

    def parts(batch: pa.RecordBatch, tokens: int = 500_000):
        sizes = np.asarray(batch.column("n_tokens"))
        group = np.cumsum(sizes) // tokens
        for g in np.unique(group):
            rows = np.flatnonzero(group == g)
            a, b = int(rows[0]), int(rows[-1]) + 1
            yield a, b, np.frombuffer(b"".join(batch.column("classes")[a:b].to_pylist()), "<u2").astype(np.int64), sizes[a:b]

    def learn(model: tuple):
        def run(batches):
            sums = None
            for batch in batches:
                for _, _, symbols, lengths in parts(batch):
                    found = expected_counts(symbols, lengths, model)
                    sums = found if sums is None else tuple(a + b for a, b in zip(sums, found))
            if sums is not None:
                flat = np.concatenate([s.ravel() for s in sums])
                yield pa.record_batch([pa.array(np.arange(len(flat)), pa.int32()), pa.array(flat)], names=["i", "n"])
        return run

    model, learned = _start(), classed.where("trained").select("classes", "n_tokens")
    for _ in range(rounds if ends else 0):
        # a fixed number of sums: one for each parameter of the model
        sums = learned.mapInArrow(learn(model), "i int, n double").groupBy("i").agg(F.sum("n").alias("n")).toArrow()
        flat = np.zeros(STATES + STATES**2 + STATES * CLASSES)
        flat[np.asarray(sums.column("i"))] = np.asarray(sums.column("n"))
        first, move, emit = np.split(flat, [STATES, STATES + STATES**2])
        emit = emit.reshape(STATES, CLASSES) + 0.01
        move = move.reshape(STATES, STATES) + 0.01
        model = ((first + 0.01) / (first + 0.01).sum(), move / move.sum(axis=1, keepdims=True),
                 emit / emit.sum(axis=1, keepdims=True))

    def weigh(batches):
        for batch in batches:
            for a, b, symbols, lengths in parts(batch):
                counted = np.asarray(batch.column("counted")[a:b]) + np.log10(ends + 1)
                within = counted - np.add.reduceat(room[symbols], np.cumsum(lengths) - lengths)
                found = log_likelihoods(symbols, lengths, model) / LOG10 + within
                known = np.asarray(batch.column("n_known")[a:b]) + (ends > 0)
                yield pa.record_batch([*(batch.column(c)[a:b] for c in ("doc_id", "trained", "n_tokens")), pa.array(known),
                                       pa.array([n_train] * (b - a), pa.int64()), pa.array(counted - lengths * base_room),
                                       pa.array(found)],
                                      names=["doc_id", "trained", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return classed.mapInArrow(weigh, "doc_id long, trained boolean, n_tokens long, n_known long, "
                                     "train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability; a seventh of the documents is held out of training."""
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return score(spark.read.parquet(f"{tables_dir}/documents.parquet"), training).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
