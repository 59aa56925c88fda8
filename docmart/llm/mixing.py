"""Probability of texts by context mixing: several bit predictors, combined by learned weights.

A token is coded in bits. The first ones say whether it is the word that the last one or two words lead
to expect (see successors). If it is not, the next bits say which slot it falls into: a frequent word has
its own, others share one with words of the same ending. Each bit is predicted from the corpus counts below
the same node in three contexts: any place, places after the same frequent word, and after the same
frequent word before that. A mixer adds the predictions' log odds under weights chosen by the bit's
depth and by how much the context has seen, and a last table corrects what remains off. Inside a
slot, known words share by their counts; a word never seen is spelled in bytes, whose bits are mixed
in the same way from the one to four bytes before. What a wrong guess would have had in its slot is not
shared out again, so the probabilities of all texts add up to a little less than one.

All counts cover the whole training corpus, and so do the examples that the weights are fitted to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm import successors
from docmart.llm.near import small_batches
from docmart.llm.words import WordBlock, mix, released, word_blocks

DEPTH = 14
SLOTS = 1 << DEPTH
OWN_SLOT = SLOTS // 2 - 1  # frequent words with a slot each; slot 0 is the end of a text
ANCHORS = 12  # the most frequent words, which slots remember over any distance
STATES = ANCHORS + 1
HELD_WORDS = 200_000  # words whose counts every executor holds; the others are joined
DISCOUNT = 0.5
ORDERS, CELLS = 4, 1 << 17
STEPS = 5  # passes over all examples to fit a mixer
SCORED_BYTES = 1 << 18  # text scored at a time; every byte of it takes some eighty bytes of arrays
SPELLED_BYTES = 1 << 15  # of words spelled at a time; every byte takes about a thousand
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAP = r"[\x20\x09-\x0D]+"


def log_odds(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Log odds of a set bit after so many were set."""
    return np.log((ones + 0.4) / (total - ones + 0.4)).astype(np.float32)


class Mixer:
    """Weights for a few predictors, one set for each gate, fitted by Newton's method.

    A step needs only sums over all examples, so any number of tasks can add up their shares.
    """

    def __init__(self, predictors: int, gates: int):
        self.weights = np.full((gates, predictors), 1.0 / predictors, np.float32)
        self.refined = np.zeros((gates, 17), np.float32)  # correction by mixed log odds, -8 to 8

    @property
    def sums(self) -> int:
        """Length of what examples returns."""
        gates, k = self.weights.shape
        return gates * (k + k * k + 2 * 17)

    def odds(self, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """Mixed log odds; predictors are on the last axis of inputs."""
        z = np.clip((inputs * self.weights[gate]).sum(-1), -8, 8)
        return z + self.refined[gate, np.rint(z).astype(np.int64) + 8]

    def examples(self, inputs: np.ndarray, gate: np.ndarray, bit: np.ndarray, times: np.ndarray | float = 1.0) -> np.ndarray:
        """Slopes and curvatures of the coding cost of bits that each occur so many times."""
        gates, k = self.weights.shape
        z = np.clip((inputs * self.weights[gate]).sum(-1), -8, 8)
        p = 1 / (1 + np.exp(-z.astype(float)))
        slope, curve = times * (bit - p), times * p * (1 - p)
        parts = [np.bincount(gate, slope * inputs[:, i], gates) for i in range(k)]
        for i in range(k):
            bent = curve * inputs[:, i]
            parts += [np.bincount(gate, bent * inputs[:, j], gates) for j in range(k)]
        place = gate * 17 + np.rint(z).astype(np.int64) + 8
        return np.concatenate([*parts, np.bincount(place, slope, gates * 17), np.bincount(place, curve, gates * 17)])

    def step(self, sums: np.ndarray, last: bool) -> None:
        """Move the weights by the sums of all examples; the last step sets the corrections instead.

        Gates without examples stay as they are.
        """
        gates, k = self.weights.shape
        slope, curve, *bins = np.split(sums, np.cumsum([gates * k, gates * k * k, gates * 17]))
        used = bins[1].reshape(gates, 17).any(1)
        if last:
            self.refined[used] = np.clip(bins[0] / (bins[1] + 10), -1, 1).reshape(gates, 17)[used].round(4)
            return
        slope = slope.reshape(k, gates).T - (self.weights - 1 / k)
        curve = curve.reshape(k, k, gates).transpose(2, 0, 1) + np.eye(k)
        move = np.linalg.solve(curve, slope[..., None])[..., 0]
        self.weights[used] = (self.weights + np.clip(move, -0.5, 0.5))[used].round(4)


def log10_bits(odds: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Log10 probability of each bit."""
    return -np.logaddexp(0, np.where(bit, -odds, odds)) / np.log(10)


def guess_costs(wrong: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Log10 probability that a guess is wrong, and right, in each state, from how often each was so."""
    shape = 2, successors.TRUST, successors.OTHERS, successors.RUNS
    ones, total = right.reshape(shape), (wrong + right).reshape(shape)

    def by(*others: int) -> np.ndarray:
        """What one predictor says: the counts with the other axes added up."""
        return np.broadcast_to(log_odds(ones.sum(others, keepdims=True), total.sum(others, keepdims=True)), shape).ravel()

    inputs = np.stack([by(2, 3), by(1, 3), by(1, 2)], -1)
    bit, _, _, run = np.indices(shape).reshape(4, -1)
    gate, mixer = bit * successors.RUNS + run, Mixer(3, 2 * successors.RUNS)
    for step in range(STEPS):
        sums = mixer.examples(inputs, gate, np.zeros_like(gate), wrong) + mixer.examples(inputs, gate, np.ones_like(gate), right)
        mixer.step(sums, step == STEPS - 1)
    odds = mixer.odds(inputs, gate)
    return np.stack([log10_bits(odds, False), log10_bits(odds, True)])


# -- Slots ------------------------------------------------------------------------------------


@dataclass
class Vocabulary:
    """Frequent words: sorted hashes and their ranks, from 0."""

    hashes: np.ndarray
    ranks: np.ndarray

    def slots(self, block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        """Slot of each word, and its state if it is an anchor (else 0)."""
        h = block.hash
        slot = block.span_hash(np.maximum(block.start, block.end - 3), block.end) % np.uint64(SLOTS // 2)
        slot = slot.astype(np.int64) + SLOTS // 2
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
            slot = np.where(self.hashes[at] == h, self.ranks[at] + 1, slot)
        return slot, np.where(slot <= ANCHORS, slot, 0)


def token_stream(block: WordBlock, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Row, last anchor, anchor before it and slot of all tokens; the ends of the texts follow the words."""
    slot, anchor = vocabulary.slots(block)
    at = np.flatnonzero(anchor)
    value, place = np.concatenate(([0, 0], anchor[at])), np.concatenate(([-1, -1], block.row[at]))
    before = np.concatenate(([0], np.cumsum(anchor > 0)))
    row = np.concatenate((block.row, np.arange(block.rows)))
    seen = np.concatenate((before[:-1], before[np.cumsum(block.counts)]))
    last = np.where(place[seen + 1] == row, value[seen + 1], 0)
    earlier = np.where(place[seen] == row, value[seen], 0)
    return row, last, earlier, np.concatenate((slot, np.zeros(block.rows, np.int64)))


class SlotModel:
    """Costs of all slots after all pairs of anchors."""

    def __init__(self, last: np.ndarray, earlier: np.ndarray):
        """last, earlier: how often each slot follows each state, state x slot."""
        trees = [last.sum(0, keepdims=True), last, earlier]
        self.inputs, self.gates, self.nodes = [], [], []
        for depth in range(DEPTH):
            nodes = [t.reshape(len(t), 2 << depth, -1).sum(2) for t in trees]
            total = [n[:, ::2] + n[:, 1::2] for n in nodes]
            self.nodes.append([(n[:, 1::2], t) for n, t in zip(nodes, total)])
            self.inputs.append([log_odds(*n) for n in self.nodes[-1]])
            self.gates.append(self.gate(depth, total[1]))
        self.mixer = Mixer(3, DEPTH * 4)

    @staticmethod
    def gate(depth: int, seen: np.ndarray) -> np.ndarray:
        return depth * 4 + np.digitize(seen, [4, 64, 1024])

    def at(self, depth: int, last: np.ndarray, earlier: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        any_, one, two = self.inputs[depth]
        shape = np.broadcast_shapes(last.shape, earlier.shape, node.shape)
        parts = [np.broadcast_to(x, shape) for x in (any_[0, node], one[last, node], two[earlier, node])]
        return np.stack(parts, -1), np.broadcast_to(self.gates[depth][last, node], shape)

    def learn(self, follow: np.ndarray) -> None:
        """Fit the weights to all tokens. follow: how often each slot follows each pair of anchors.

        A token is predicted from the counts of all others, as a new text's tokens are.
        """
        for depth in range(DEPTH):
            times = follow.reshape(STATES, STATES, 2 << depth, -1).sum(3)
            last, earlier, child = np.nonzero(times)
            node, bit = child >> 1, child & 1
            at = [(np.zeros_like(last), node), (last, node), (earlier, node)]
            inputs = [log_odds(ones[i] - bit, total[i] - 1) for i, (ones, total) in zip(at, self.nodes[depth])]
            gate = self.gate(depth, self.nodes[depth][1][1][last, node] - 1)
            examples = np.stack(inputs, -1), gate, bit, times[last, earlier, child]
            for step in range(STEPS):
                self.mixer.step(self.mixer.examples(*examples), step == STEPS - 1)

    def costs(self) -> np.ndarray:
        """Log10 probability of each slot: last anchor x anchor before x slot."""
        cost = np.zeros((STATES, STATES, 1), np.float32)
        states = np.arange(STATES)
        for depth in range(DEPTH):
            inputs, gate = self.at(depth, states[:, None, None], states[None, :, None], np.arange(1 << depth)[None, None, :])
            odds = self.mixer.odds(inputs, gate)
            both = np.stack([log10_bits(odds, False), log10_bits(odds, True)], -1)
            cost = (cost[..., None] + both).reshape(STATES, STATES, -1).astype(np.float32)
        return cost


# -- Spelling ---------------------------------------------------------------------------------


def letters(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every word with a closing space: its word, and itself with the four bytes before it."""
    length = block.end - block.start + 1
    word = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    at = block.start[word] + place
    data = np.where(place == length[word] - 1, 32, np.append(block.data, 32)[at])
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    run = data.copy()
    for order in range(1, ORDERS + 1):
        back = np.where(place >= order, np.concatenate((np.zeros(order, np.uint64), data))[: len(data)], np.uint64(0))
        run |= back << np.uint64(8 * order)
    return word, run


def bits(run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight bits of each byte, and each one's cell in every order's table."""
    data, context, cells = run & np.uint64(255), np.zeros(len(run), np.uint64), []
    prefix = [(data | np.uint64(256)) >> np.uint64(8 - k) for k in range(8)]
    for order in range(1, ORDERS + 1):
        context = context * np.uint64(257) + (run >> np.uint64(8 * order) & np.uint64(255)) + np.uint64(1)
        base = mix(context)
        cells.append(np.stack([mix(base + p) % np.uint64(CELLS) for p in prefix], 1).astype(np.int64) + (order - 1) * CELLS)
    bit = np.stack([data >> np.uint64(7 - k) & np.uint64(1) for k in range(8)], 1).astype(np.int64)
    return bit.ravel(), np.stack(cells, -1).reshape(-1, ORDERS)


class SpellingModel:
    def __init__(self, zeros: np.ndarray, ones: np.ndarray):
        self.ones, self.total = ones, zeros + ones
        self.inputs = log_odds(ones, self.total)
        self.mixer = Mixer(ORDERS, 16)

    def gate(self, total: np.ndarray) -> np.ndarray:
        return (total[:, 2:] > 2).sum(1) * 4 + (total[:, 3] > 30) * 2 + (total[:, 2] > 30)

    def examples(self, run: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Share of bytes that occur so many times in the sums of a step; a bit is predicted from all others' counts."""
        bit, cells = bits(run)
        total = self.total[cells] - 1
        return self.mixer.examples(log_odds(self.ones[cells] - bit[:, None], total), self.gate(total), bit, np.repeat(times, 8))

    def cost(self, block: WordBlock, wanted: np.ndarray) -> np.ndarray:
        """Log10 probability of the spelling of each wanted word; the others are not spelled."""
        block = replace(block, start=block.start[wanted], end=block.end[wanted], row=block.row[wanted])
        if not len(block.start):
            return np.zeros(0)
        word, run = letters(block)
        bit, cells = bits(run)
        return np.bincount(np.repeat(word, 8), log10_bits(self.mixer.odds(self.inputs[cells], self.gate(self.total[cells])), bit > 0), len(block.start))


# -- Spark jobs -------------------------------------------------------------------------------


def cell_sums(rows: DataFrame, count, cells: int, kind: type = np.int64) -> np.ndarray:
    """Sum over all tasks of count(batch), a vector of cells numbers; one row per used cell and task moves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, kind)
        for batch in batches:
            total += released(count)(batch)
        used = np.flatnonzero(total)
        for at in range(0, len(used), 100_000):
            part = used[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], ["cell", "n"])

    schema = "cell long, n long" if kind is np.int64 else "cell long, n double"
    found = rows.mapInArrow(run, schema).groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(cells, kind)
    total[found["cell"].to_numpy()] = found["n"].to_numpy()
    return total


def word_counts(docs: DataFrame) -> DataFrame:
    """Rows (word, times) of all words; times: occurrences in training texts, 0 for the others' own words."""
    lower = F.translate("text", UPPER, LOWER)
    words = docs.filter("text is not null").select("training", F.explode(F.split(lower, GAP)).alias("word"))
    return words.filter("word != ''").groupBy("word").agg(F.sum(F.col("training").cast("long")).alias("times"))


def most_frequent(words: DataFrame, limit: int) -> pa.Table:
    """At most limit words, the most frequent ones: all that occur more often than some count.

    The count comes from a histogram of at most a few hundred rows, so no more than limit words move.
    """
    level = F.floor(F.log2("times") * 8)
    steps = words.filter("times > 0").groupBy(level.alias("level")).count().collect()
    kept, lowest = 0, None
    for row in sorted(steps, key=lambda r: -r["level"]):
        kept += row["count"]
        if kept > limit:
            break
        lowest = row["level"]
    chosen = words.filter("times > 0").filter(level >= lowest) if lowest is not None else words.limit(0)
    return chosen.select("word", "times").toArrow()


def hashes_of(words: pa.Array) -> np.ndarray:
    return np.concatenate([b.hash for b in word_blocks(words)] or [np.zeros(0, np.uint64)])


@dataclass
class Summary:
    """Sizes of the training corpus in tokens: all, distinct, and texts."""

    tokens: int
    distinct: int
    texts: int


def score_texts(spark: SparkSession, docs: DataFrame, scratch: str) -> DataFrame:
    """Score every row of docs (doc_id, text, training) under a model of its training rows.

    Columns doc_id, training, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte. Tokens
    are the text's words, A-Z in lower case, and one end. base_score is the smoothed unigram log10
    probability, score the mixed model's. A training text is guessed from what follows the same words
    elsewhere, so that its score compares with the others'. NULL counts as the empty text. scratch: a new folder.
    """

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    counted = stored(word_counts(docs), "counts")
    texts = docs.filter("training").count()
    sums = counted.agg(F.sum("times"), F.count(F.when(F.col("times") > 0, 1))).first()
    size = Summary((sums[0] or 0) + texts, sums[1] + (texts > 0), texts)
    held = most_frequent(counted, HELD_WORDS)
    times, held_hashes = held["times"].to_numpy(), hashes_of(held["word"].combine_chunks() if len(held) else pa.array([], pa.string()))
    top = np.lexsort((held_hashes, -times))[:OWN_SLOT]
    order = np.argsort(held_hashes[top])
    vocabulary = Vocabulary(held_hashes[top][order], order)

    training = docs.filter("training").select("text")
    with small_batches(spark):
        contexts = successors.count_successors(training)
    asked = 2 * successors.STATES

    # Over all training texts: how often guesses are right and wrong, then how often slots follow pairs of anchors.
    def follow(batch: pa.RecordBatch) -> np.ndarray:
        found = [np.zeros(0, np.int64)]
        for block in word_blocks(batch.column(0), block_bytes=SCORED_BYTES):
            _, last, earlier, slot = token_stream(block, vocabulary)
            found.append((last * STATES + earlier) * SLOTS + slot + asked)
            state, right, _, _ = successors.questions(block, contexts, np.ones(block.rows, bool))
            found.append((state + right * successors.STATES)[state >= 0])
        return np.bincount(np.concatenate(found), minlength=asked + STATES * STATES * SLOTS)

    with small_batches(spark):
        followed = cell_sums(training, follow, asked + STATES * STATES * SLOTS)
    guesses = guess_costs(*followed[:asked].reshape(2, -1))
    followed = followed[asked:].reshape(STATES, STATES, SLOTS)
    slots = SlotModel(followed.sum(1), followed.sum(0))
    slots.learn(followed)
    costs = slots.costs()

    # Spelling of words, from all distinct training words: how often each byte follows each four.
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [letters(block)[1] for block in word_blocks(batch.column(0))]
            run, times = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(run.view(np.int64)), pa.array(times)], ["run", "times"])

    runs = counted.filter("times > 0").select("word").mapInArrow(spell, "run long, times long")
    runs = stored(runs.groupBy("run").agg(F.sum("times").alias("times")), "spelling")

    def over_runs(count, cells: int, kind: type) -> np.ndarray:
        """Sum of count(run, times) over all runs."""

        def part(batch: pa.RecordBatch) -> np.ndarray:
            return count(batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy())

        return cell_sums(runs, part, cells, kind)

    def seen(run: np.ndarray, times: np.ndarray) -> np.ndarray:
        bit, cells = bits(run)
        cells = (bit[:, None] * ORDERS * CELLS + cells).ravel()
        return np.bincount(cells, np.repeat(times, 8 * ORDERS), 2 * ORDERS * CELLS).astype(np.int64)

    spelling = SpellingModel(*over_runs(seen, 2 * ORDERS * CELLS, np.int64).reshape(2, -1))
    for step in range(STEPS):
        spelling.mixer.step(over_runs(spelling.examples, spelling.mixer.sums, np.float64), step == STEPS - 1)

    # What each word costs inside its slot.
    def slot_of(words: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([vocabulary.slots(b)[0] for b in word_blocks(words)] or [np.zeros(0, np.int64)]))

    by_slot = counted.select(F.arrow_udf(slot_of, "long")("word").alias("slot"), "times").groupBy("slot")
    shares = by_slot.agg(F.sum("times").alias("n"), F.count(F.when(F.col("times") > 0, 1)).alias("types")).collect()
    total, types = np.zeros(SLOTS), np.zeros(SLOTS)
    for row in shares:
        total[row["slot"]], types[row["slot"]] = row["n"], row["types"]

    def inside(words: pa.Array, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each word and its log10 share of its slot."""
        hashes, share, first = [np.zeros(0, np.uint64)], [np.zeros(0)], 0
        for block in word_blocks(words, block_bytes=SPELLED_BYTES):
            slot, n = vocabulary.slots(block)[0], times[first : first + len(block.start)]
            first += len(n)
            whole = np.maximum(total[slot], 1)
            known = np.log10(np.where(slot < SLOTS // 2, 1, np.maximum(n - DISCOUNT, DISCOUNT) / whole))
            new = n == 0
            if new.any():
                # Its slot is known already, so its spelling counts among the spellings that lead there.
                there = (types[slot] + 1) / (types[SLOTS // 2 :].sum() + SLOTS // 2)
                fresh = np.where(total[slot] > 0, np.log10(DISCOUNT * np.maximum(types[slot], 1) / whole), 0) - np.log10(there)
                known[new] = fresh[new] + spelling.cost(block, new)
            hashes.append(block.hash)
            share.append(known)
        return np.concatenate(hashes), np.concatenate(share)

    def priced(rows: pa.StructArray) -> pa.Array:
        h, share = inside(rows.field("word"), rows.field("times").to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(h.view(np.int64)), pa.array(share)], ["hash", "share"])

    prices = counted.select(F.arrow_udf(released(priced), "hash long, share double")(F.struct("word", "times")).alias("p"), "times").select("p.*", "times")
    order = np.argsort(held_hashes)
    hashes, held_times = held_hashes[order], times[order]
    held_share = inside(held["word"].combine_chunks(), times)[1][order] if len(held) else np.zeros(0)
    held_base = np.log10(held_times + 0.5)
    end = np.log10(size.texts + 0.5)

    def score(rows: pa.StructArray) -> pa.Array:
        parts, counted = [], rows.field("training").to_numpy(zero_copy_only=False)
        for block in word_blocks(rows.field("text"), block_bytes=SCORED_BYTES):
            row, last, earlier, slot = token_stream(block, vocabulary)
            state, right, word_at, end_at = successors.questions(block, contexts, counted[block.first_row : block.first_row + block.rows])
            place = np.concatenate((word_at, end_at))
            guess = np.where(state >= 0, guesses[right.astype(np.int8), state], 0).sum(0)[place]
            left = ~right.any(0)[place]  # tokens that no guess has settled
            h, n = block.hash, block.rows
            to_price = left[: len(h)]
            at = np.minimum(np.searchsorted(hashes, h), max(len(hashes) - 1, 0))
            known = hashes[at] == h if len(hashes) else np.zeros(len(h), bool)
            own, at = block.row[known], at[known]
            rest = np.concatenate(([0], np.cumsum(np.bincount(block.row[~known], minlength=n)))).astype(np.int32)
            columns = [
                block.counts + 1,
                np.bincount(own, minlength=n) + (size.texts > 0),
                np.bincount(own, held_base[at], n) + end,
                np.bincount(row, guess + left * costs[last, earlier, slot], n) + np.bincount(own, to_price[known] * held_share[at], n),
            ]
            other = pa.StructArray.from_arrays([pa.array(h[~known].view(np.int64)), pa.array(to_price[~known])], ["hash", "priced"])
            lists = pa.ListArray.from_arrays(pa.array(rest), other)
            parts.append(pa.StructArray.from_arrays([*map(pa.array, columns), lists], ["n_tokens", "n_known", "base", "score", "others"]))
        return pa.concat_arrays(parts)

    kind = "n_tokens long, n_known long, base double, score double, others array<struct<hash: long, priced: boolean>>"
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "training", F.octet_length(F.coalesce("text", F.lit(""))).alias("bytes"),
        F.arrow_udf(released(score), kind)(F.struct("text", "training")).alias("s"),
    )
    with small_batches(spark):
        rows = stored(rows.select("row", "doc_id", "training", "bytes", "s.*"), "scored")
    others = rows.select("row", F.inline("others")).join(prices, "hash").groupBy("row").agg(
        F.count(F.when(F.col("times") > 0, 1)).alias("more_known"),
        F.sum(F.log10(F.col("times") + 0.5)).alias("more_base"),
        F.sum(F.when(F.col("priced"), F.col("share"))).alias("more_score"),
    )
    more = lambda name: F.coalesce(f"more_{name}", F.lit(0))
    whole = float(np.log10(size.tokens + 0.5 * (size.distinct + 1)))
    total_score = F.col("score") + more("score")
    return rows.join(others, "row", "left").select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("n_known") + more("known")).alias("n_known"),
        F.lit(size.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more("base") - F.col("n_tokens") * whole).alias("base_score"),
        total_score.alias("score"),
        (-total_score * float(np.log2(10)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"),
    )
