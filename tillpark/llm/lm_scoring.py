"""Language-model scores by prediction by partial matching, pretrained on part of the documents.

A document is a sequence of lower-cased words and one end mark. Every word is predicted byte by byte in a trie:

1. A byte is looked for after the five bytes before it. Contexts begin with the word: before its first byte stands a
   space, and before that the document's kind.
2. A byte unseen in a context escapes to the next shorter one, where the bytes the longer one knows are excluded. The
   escape probability comes from the number of distinct bytes seen (method C).
3. The longest contexts count every occurrence; a shorter one counts a byte once for each longer context it follows in.

A kind is a group of very frequent words that keep to the same documents, which mostly means a language. A document is
of the kind whose words it uses most, and pays once for naming it.

Contexts of five bytes cannot tell that a whole passage was seen before. So a run of words (cut after words whose hash
meets a condition, so that equal passages have equal runs) that stands elsewhere in the training documents is predicted
as one unit; any other run pays an escape, and the trie predicts all its words.

A training document is scored like an unseen one: its own occurrences are left out of the counts of runs and bytes.

Counts of runs and words come from all training documents and stay distributed: documents meet them in one join. The trie
and the most frequent words (for the single-word baseline) travel to the workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpark.llm.frames import read_table, stored
from tillpark.llm.words import Words, hash_words, mix, range_hashes, text_bytes, text_groups

RUN_MASK = 15
#: Words counted inside the tasks. They take 16 bytes each there and spare a joined row for every text they stand in.
FREQUENT = 1 << 19
#: The most frequent words, which tell kinds of documents apart; there are never more kinds than these.
TELLING = 32
ORDER = 5
#: Bytes of text whose spelling is worked on at a time; it takes some hundred bytes of memory for each.
_SPELLED = 1 << 20

_U = np.uint64
_END = mix(np.array([0x5EED], _U))[0]
_SPACE = 32

_COUNT = "key long, is_run boolean, n long"
_UNIT = "row_key long, key long, times long, spelled double, doc_id long, held boolean, tokens long, known long, base double"


def _with_ends(words: Words) -> Words:
    """The same words with an end mark after each text."""
    texts = len(words.first) - 1
    at = words.first[1:]
    return Words(
        np.insert(words.hashes, at, _END), np.insert(words.begin, at, -1), np.insert(words.end, at, -1), words.first + np.arange(texts + 1)
    )


def _spelling(data: np.ndarray, words: Words, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trie codes (context and byte) of every word's bytes and of the space after it; and each code's word.

    `kind` has the kind of each word's document, which stands before the space before the word. An end mark has no
    bytes, so it is a space where a word should begin.
    """
    letters = np.append(data, np.uint8(_SPACE))
    letters[(letters >= 65) & (letters <= 90)] += 32
    size = words.end - words.begin + 1
    stop = np.cumsum(size)
    word = np.repeat(np.arange(len(size)), size)
    chars = letters[np.arange(len(word)) + np.repeat(words.begin - stop + size, size)]
    chars[stop - 1] = _SPACE
    # All words in a row, each after as many bytes as a context has.
    place = np.arange(len(word)) + ORDER * (word + 1)
    line = np.full(len(word) + ORDER * len(size), _SPACE)
    line[place] = chars
    line[stop - size + ORDER * np.arange(1, len(size) + 1) - 2] = kind
    codes = line.copy()
    for back in range(1, ORDER + 1):
        codes[back:] |= line[:-back] << (8 * back)
    return codes[place], word


def _find(codes: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each hash in the sorted codes, and whether it is there."""
    if not len(codes):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    slot = np.minimum(np.searchsorted(codes, hashes), len(codes) - 1)
    return slot, codes[slot] == hashes


@dataclass
class Kinds:
    """Telling words, sorted by hash, and the kind each of them speaks for."""

    codes: np.ndarray
    kind: np.ndarray

    @property
    def count(self) -> int:
        return int(self.kind.max(initial=0)) + 1

    def of(self, words: Words) -> np.ndarray:
        """Kind of every text: the one whose telling words it uses most; the first if it uses none or at a tie."""
        slot, known = _find(self.codes, words.hashes)
        text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[known]
        votes = np.bincount(text * self.count + self.kind[slot[known]], minlength=(len(words.first) - 1) * self.count)
        return votes.reshape(-1, self.count).argmax(1).astype(np.int32)


def group_telling(together: np.ndarray) -> np.ndarray:
    """Kind of every telling word. together[i, j]: documents that hold both i and j, the most frequent word first.

    A word joins the kind whose first word stands in most of its documents, or opens a kind if none stands in half.
    """
    first, kind = [], np.zeros(len(together), np.int64)
    for i, row in enumerate(together):
        shared = row[first] / max(1, row[i])
        if len(first) and shared.max() >= 0.5:
            kind[i] = shared.argmax()
        else:
            kind[i] = len(first)
            first.append(i)
    return kind


def _unit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of words and of runs."""
    for whole in batches:
        for batch in text_groups(whole):
            words = _with_ends(hash_words(*text_bytes(batch.column("text")), lower=True))
            for is_run, units in ((False, words.hashes), (True, range_hashes(words.hashes, *_parts(words), 5))):
                key, n = np.unique(units, return_counts=True)
                yield pa.record_batch({"key": pa.array(key.view(np.int64)), "is_run": pa.array(np.full(len(n), is_run)), "n": pa.array(n)})


def _together(batches: Iterator[pa.RecordBatch], codes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents that hold both of two telling words, for each two."""
    total = np.zeros((len(codes), len(codes)))
    for whole in batches:
        for batch in text_groups(whole):
            words = hash_words(*text_bytes(batch.column("text")), lower=True)
            slot, known = _find(codes, words.hashes)
            holds = np.zeros((batch.num_rows, len(codes)))
            holds[np.repeat(np.arange(batch.num_rows), np.diff(words.first))[known], slot[known]] = 1
            total += holds.T @ holds
    yield pa.record_batch({"pair": pa.array(np.arange(total.size)), "n": pa.array(total.ravel().astype(np.int64))})


def find_kinds(training: DataFrame, counts: DataFrame, telling: int = TELLING) -> Kinds:
    """Group the most frequent words of all training texts by the documents they share. counts: key and count of each word."""
    top = counts.where(F.col("key") != int(_END.view(np.int64))).orderBy(F.desc("count"), "key").limit(telling).toPandas()
    if top.empty:
        return Kinds(np.zeros(0, _U), np.zeros(0, np.int64))
    ranked = top["key"].to_numpy(np.int64).view(_U)
    order = np.argsort(ranked)
    codes = ranked[order]
    pairs = training.mapInArrow(lambda rows: _together(rows, codes), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    together = np.zeros(len(codes) ** 2)
    together[pairs["pair"]] = pairs["n"]
    rank = np.argsort(order)
    kind = group_telling(together.reshape(len(codes), -1)[np.ix_(rank, rank)])
    return Kinds(codes, kind[order])


def _spelling_counts(batches: Iterator[pa.RecordBatch], kinds: Kinds) -> Iterator[pa.RecordBatch]:
    """Occurrences of bytes in their longest contexts."""
    for whole in batches:
        for batch in text_groups(whole):
            data, offsets = text_bytes(batch.column("text"))
            words = _with_ends(hash_words(data, offsets, lower=True))
            kind = np.repeat(kinds.of(words), np.diff(words.first))
            _, one, times = np.unique(mix(words.hashes + kind.astype(_U)), return_index=True, return_counts=True)
            codes, word = _spelling(data, Words(words.hashes[one], words.begin[one], words.end[one], one), kind[one])
            codes, place = np.unique(codes, return_inverse=True)
            yield pa.record_batch({"code": pa.array(codes), "n": pa.array(np.bincount(place, times[word]).astype(np.int64))})


@dataclass
class Level:
    """The trie's contexts of one length, and the bytes seen in them; both sorted.

    Of every code (context and byte): its count, the place of its context and the byte's chance in the next shorter
    context. Of every context: the sum of counts, the number of distinct bytes and the chance that the next shorter
    context leaves for other bytes.
    """

    codes: np.ndarray
    count: np.ndarray
    context: np.ndarray
    lower: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    left: np.ndarray


def _escapes(distinct: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Units given to escapes: the distinct bytes of each context, or none where no other byte is left."""
    return np.where(left > 1e-6, distinct, 0)


def trie_levels(codes: np.ndarray, counts: np.ndarray, order: int = ORDER) -> tuple[list[Level], np.ndarray]:
    """The trie's levels, shortest contexts first, and the chance of each distinct code in its context of `order` bytes."""
    codes, place = np.unique(codes, return_inverse=True)
    seen = [(codes, np.bincount(place, counts, len(codes)))]
    for size in range(order, 0, -1):
        shorter, n = np.unique(seen[-1][0] & ((1 << 8 * size) - 1), return_counts=True)
        seen.append((shorter, n))
    levels, chance = [], np.zeros(0)
    for size, (codes, n) in enumerate(reversed(seen)):
        lower = chance[np.searchsorted(levels[-1].codes, codes & ((1 << 8 * size) - 1))] if levels else np.full(len(codes), 1 / 256)
        contexts, context, distinct = np.unique(codes >> 8, return_inverse=True, return_counts=True)
        total = np.bincount(context, n, len(contexts))
        left = 1 - np.bincount(context, lower, len(contexts))
        chance = n / (total + _escapes(distinct, left))[context]
        levels.append(Level(codes, n.astype(np.float32), context.astype(np.int32), lower.astype(np.float32), contexts, total, distinct, left))
    return levels, chance


def _chances(levels: list[Level], codes: np.ndarray, text: np.ndarray, weight: np.ndarray, found: tuple | None = None) -> np.ndarray:
    """Chance of each code, after the weights that its own text gave the longest contexts are taken out again.

    `found` is what `_find` tells of the codes among those of the longest contexts, if the caller has it.
    """
    if not levels or not len(codes):
        return np.full(len(codes), 1 / 256)
    level, shorter = levels[-1], (1 << 8 * (len(levels) - 1)) - 1
    slot, seen = found or _find(level.codes, codes)
    cell, cell_of = np.unique(text[seen] * len(level.codes) + slot[seen], return_inverse=True)
    owner, at = np.divmod(cell, max(1, len(level.codes)))
    own = np.bincount(cell_of, weight[seen], len(cell))
    count = level.count[at] - own
    gone = count < 0.5

    # What the text leaves of each context it uses.
    used = owner * len(level.contexts) + level.context[at]
    first = np.diff(used, prepend=-1) != 0
    used, use = used[first], np.cumsum(first) - 1
    place = used % max(1, len(level.contexts))
    total = level.total[place] - np.bincount(use, own, len(used))
    distinct = level.distinct[place] - np.bincount(use, gone, len(used))
    left = level.left[place] + np.bincount(use, gone * level.lower[at], len(used))
    escape = lambda total, distinct, left: np.where(distinct > 0, _escapes(distinct, left) / np.maximum(total + distinct, 1) / np.maximum(left, 1e-6), 1)

    new = np.flatnonzero(~seen)
    context, known = _find(level.contexts, codes[new] >> 8)
    down = np.where(known, escape(level.total[context], level.distinct[context], level.left[context]), 1) if len(level.contexts) else np.ones(len(new))
    mine, using = _find(used, text[new] * len(level.contexts) + context)
    using &= known
    down[using] = escape(total, distinct, left)[mine[using]]

    # A code that only this text has was counted once in the shorter context.
    lower = _chances(
        levels[:-1], np.concatenate([level.codes[at[gone]], codes[new]]) & shorter if levels[:-1] else np.zeros(gone.sum() + len(new), np.int64),
        np.concatenate([owner[gone], text[new]]), np.repeat([1.0, 0.0], [gone.sum(), len(new)]),
    )
    chance = count / np.maximum(total + _escapes(distinct, left), 1)[use]
    chance[gone] = escape(total, distinct, left)[use[gone]] * lower[: gone.sum()]
    out = np.empty(len(codes))
    out[seen], out[new] = chance[cell_of], down * lower[gone.sum() :]
    return out


def logs_without_own(levels: list[Level], codes: np.ndarray, text: np.ndarray, weight: np.ndarray, found: tuple | None = None) -> np.ndarray:
    """log10 probability of each code, after the weights that its own text gave the trie are taken out again."""
    return np.log10(np.maximum(_chances(levels, codes, text, weight, found), 1e-30))


def trie_logs(codes: np.ndarray, counts: np.ndarray, order: int = ORDER) -> np.ndarray:
    """log10 probability of each byte in each context of `order` bytes, with escapes and exclusion."""
    every = np.arange(256 ** (order + 1))
    return logs_without_own(trie_levels(codes, counts, order)[0], every, np.zeros(len(every), np.int64), np.zeros(len(every)))


def _parts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last + 1 token of every run. `words` has end marks, which close a run."""
    last = (words.hashes & _U(RUN_MASK)) == 0
    last[words.first[1:] - 1] = True
    stop = np.flatnonzero(last) + 1
    return np.concatenate([[0], stop[:-1]]), stop


def _by_text(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place of every distinct hash of a text, which of them each hash is, and how often the text has it."""
    return np.unique(mix(hashes + mix(text.astype(_U))), return_index=True, return_inverse=True, return_counts=True)[1:]


def _units(batches: Iterator[pa.RecordBatch], model: dict) -> Iterator[pa.RecordBatch]:
    """One row for each run, with what the trie says of its words, and one for each word of a text that is not frequent.

    A text's first run carries the text's own columns.
    """
    for whole in batches:
        for batch in text_groups(whole, most=_SPELLED):
            data, offsets = text_bytes(batch.column("text"))
            words = _with_ends(hash_words(data, offsets, lower=True))
            held = batch.column("held").to_numpy(zero_copy_only=False)
            begin, end = _parts(words)
            row = np.searchsorted(words.first, begin, "right") - 1
            run = range_hashes(words.hashes, begin, end, 5)
            _, which, times = _by_text(run, row)
            run_own = np.where(held[row], 0, times[which])

            token_text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            one, which, times = _by_text(words.hashes, token_text)
            text = token_text[one]
            # Texts share many words: each is spelled and looked up once, then copied to the texts that hold it.
            kind = model["kinds"].of(words)[text]
            _, alike, same = np.unique(words.hashes[one] + mix(kind.astype(_U)), return_index=True, return_inverse=True)
            at = one[alike]
            codes, word = _spelling(data, Words(words.hashes[at], words.begin[at], words.end[at], at), kind[alike])
            size = np.bincount(word, minlength=len(at))
            begins, size = (np.cumsum(size) - size)[same], size[same]
            word = np.repeat(np.arange(len(one)), size)
            copy = np.arange(len(word)) + np.repeat(begins - np.cumsum(size) + size, size)
            slot, seen = _find(model["levels"][-1].codes, codes)
            slot, seen = slot[copy], seen[copy]
            # What unseen texts share with the longest contexts needs nothing taken out.
            plain = seen & held[text][word]
            logs = np.empty(len(word))
            logs[plain] = model["logs"][slot[plain]]
            rest = np.flatnonzero(~plain)
            word_of, own = word[rest], np.where(held[text], 0, times)
            logs[rest] = logs_without_own(model["levels"], codes[copy[rest]], text[word_of], own[word_of], (slot[rest], seen[rest]))
            spelled = np.add.reduceat(np.bincount(word, logs, len(one))[which], begin)

            slot, frequent = (found[same] for found in _find(model["codes"], words.hashes[at]))
            known = np.where(frequent, times, 0)
            base = np.zeros(len(one))
            base[frequent] = (times * model["base"][slot])[frequent] if len(model["base"]) else 0
            rare = np.flatnonzero(~frequent)
            first = np.searchsorted(begin, words.first[:-1])
            lead = np.full(len(row) + len(rare), -1)
            lead[first] = np.arange(batch.num_rows)
            lead = pa.array(lead, mask=lead < 0)
            sums = lambda values: np.bincount(text, values, batch.num_rows)
            yield pa.record_batch({
                "row_key": batch.column("row_key").take(pa.array(np.concatenate([row, text[rare]]))),
                "key": pa.array(np.concatenate([run, words.hashes[one[rare]]]).view(np.int64)),
                "times": pa.array(np.concatenate([run_own, times[rare]])),
                "spelled": pa.array(np.concatenate([spelled, np.zeros(len(rare))]), mask=np.arange(len(lead)) >= len(row)),
                "doc_id": batch.column("doc_id").cast(pa.int64()).take(lead), "held": batch.column("held").take(lead),
                "tokens": pa.array(np.diff(words.first)).take(lead), "known": pa.array(sums(known).astype(np.int64)).take(lead),
                "base": pa.array(sums(base)).take(lead),
            })


def score_documents(docs: DataFrame, held: str = "held_out", frequent: int = FREQUENT) -> DataFrame:
    """log10 probability of every document, learning from the rows whose column `held` is false.

    Reads doc_id, text and `held`. Returns one row per input row: doc_id, held_out, n_tokens, n_known (tokens that
    occur in training documents), train_tokens, base_score and score. base_score is that of single words with half
    a count added to each; it and n_known count a training document's own words too. A null or empty text is an end
    mark alone. Repeated rows get equal scores. Without training documents every byte is equally likely.
    """
    texts = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text", F.coalesce(held, F.lit(False)).alias("held")
    )
    training = texts.where(~F.col("held")).select("text")
    counts = stored(training.mapInArrow(_unit_counts, _COUNT).groupBy("key", "is_run").agg(F.sum("n").alias("count")), "unit-counts")
    size = {r["is_run"]: (r["all"], r["distinct"]) for r in counts.groupBy("is_run").agg(F.sum("count").alias("all"), F.count("*").alias("distinct")).collect()}
    everything, distinct = size.get(False, (0, 0))
    runs, distinct_runs = size.get(True, (0, 0))
    single = counts.where("not is_run").select("key", "count")
    top = single.orderBy(F.desc("count"), "key").limit(frequent).toArrow().sort_by("key")
    codes = top["key"].to_numpy().view(_U)
    order = np.argsort(codes)
    kinds = find_kinds(training, single)
    spelled = training.mapInArrow(lambda rows: _spelling_counts(rows, kinds), "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    levels, chance = trie_levels(spelled["code"].to_numpy(), spelled["n"].to_numpy())
    model = {
        "codes": codes[order], "kinds": kinds, "levels": levels, "logs": np.log10(chance),
        "base": np.log10((top["count"].to_numpy()[order] + 0.5) / (everything + 0.5 * (distinct + 1))),
    }

    # A run that other documents have is scored as one; otherwise its words are, and the escape to them.
    share = float(max(1, runs + distinct_runs))
    escape = float(np.log10(distinct_runs / share)) if distinct_runs else 0.0
    is_run, count = F.col("spelled").isNotNull(), F.coalesce("count", F.lit(0))
    elsewhere = count - F.col("times")
    score = F.when(elsewhere > 0, F.log10(elsewhere / share)).otherwise(F.col("spelled") + escape)
    base = F.col("times") * F.log10((count + 0.5) / F.lit(everything + 0.5 * (distinct + 1)))
    per_doc = texts.mapInArrow(lambda rows: _units(rows, model), _UNIT).join(counts.select("key", "count"), "key", "left").select(
        "row_key", "doc_id", "held", "tokens",
        F.when(is_run, F.col("known")).when(count > 0, F.col("times")).alias("known"),
        F.when(is_run, F.col("base")).otherwise(base).alias("base"), F.when(is_run, score).alias("score"),
    ).groupBy("row_key").agg(
        F.max("doc_id").alias("doc_id"), F.max("held").alias("held"), F.count("tokens").alias("copies"),
        *(F.sum(c).alias(c) for c in ("tokens", "known", "base", "score")),
    )
    share_of = lambda c: F.col(c) / F.col("copies")
    return per_doc.select(
        "doc_id", F.col("held").alias("held_out"), share_of("tokens").cast("long").alias("n_tokens"), share_of("known").cast("long").alias("n_known"),
        F.lit(everything).cast("long").alias("train_tokens"), share_of("base").alias("base_score"),
        (share_of("score") - float(np.log10(kinds.count))).alias("score"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document; a fifth of them, chosen by doc_id, is kept out of the training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    return score_documents(docs.select("doc_id", "text", held_out.alias("held_out")))
