"""Grouping of spelling variants: words one edit apart, the rarer ones led to the more frequent.

Two words one edit apart share their first or their last half.  Spark deals the
vocabulary into blocks of words that share a half, sorted.  In a block the
edit-distance matrix of a word against the whole sorted list is computed one
column of letters at a time: words that share a prefix lie in one range of the list, as
the lengths of their common prefixes tell, and share one banded matrix row.  A range is skipped
as soon as its prefix is more than one edit away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.storage import stored

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_LENGTH, LEAST_COUNT = 5, 3
# Bounds of work arrays: letters of a list, and words compared with it at once.
_LETTERS_AT_ONCE, _WORDS_AT_ONCE = 4_000_000, 20_000


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of Latin letters, A-Z in lower case; none for a null text."""
    text = F.translate("text", CAPITALS, CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTER_RUN), F.lit(0))).alias("word"))


def common_prefixes(letters: np.ndarray) -> np.ndarray:
    """Length of the prefix that each row shares with the row before; 0 for the first."""
    differ = letters[1:] != letters[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), letters.shape[1])
    return np.concatenate(([0], shared))


def one_edit_pairs(letters: np.ndarray, lengths: np.ndarray, block: np.ndarray, known: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (query, other) of rows of one block that are exactly one edit apart.

    ``letters`` holds one word per row, sorted within blocks and padded with at least two zeros.
    The words of a block share their first ``known`` letters.
    """
    shared = common_prefixes(letters)
    border = np.concatenate(([True], block[1:] != block[:-1]))
    shared[border] = -1
    starts = np.flatnonzero(border)
    nth = np.cumsum(border) - 1
    waiting = queries[np.argsort(known[queries], kind="stable")]
    depths = known[waiting]
    query, low, high = (np.empty(0, np.int64) for _ in range(3))
    cells = np.empty((3, 0), np.int8)  # distances of the range's prefix to the query's prefixes one shorter, as long and one longer
    found = []
    depth = int(depths[0]) if len(depths) else 0
    while len(query) or len(waiting):
        if not len(query):
            depth = int(depths[0])
        new = int(np.searchsorted(depths, depth, "right"))
        if new:
            q, waiting, depths = waiting[:new], waiting[new:], depths[new:]
            query, low = np.concatenate((query, q)), np.concatenate((low, starts[nth[q]]))
            high = np.concatenate((high, np.append(starts, len(letters))[nth[q] + 1]))
            cells = np.hstack((cells, np.repeat(np.array([[1 if depth else 2], [0], [1]], np.int8), new, axis=1)))
        # cut every range by its next letter
        cuts = np.flatnonzero(shared <= depth)
        first, last = np.searchsorted(cuts, low), np.searchsorted(cuts, high)
        parts = last - first
        at = np.repeat(first - np.cumsum(parts) + parts, parts) + np.arange(parts.sum())
        query, (shorter, equal, longer) = np.repeat(query, parts), np.repeat(cells, parts, axis=1)
        low, high = cuts[at], np.append(cuts, len(letters))[at + 1]
        letter = letters[low, depth]
        # words that end here
        ends = letter == 0
        if ends.any():
            beyond = lengths[query] - depth
            distance = np.select([beyond == -1, beyond == 0, beyond == 1], [shorter, equal, longer], 2)
            hit = np.flatnonzero(ends & (distance == 1))
            found.append((query[hit], low[hit]))
        before = letters[query, depth - 1] if depth else np.zeros(len(query), letters.dtype)
        one_shorter = np.minimum(equal + 1, shorter + (letter != before))
        as_long = np.minimum(np.minimum(equal + (letter != letters[query, depth]), longer + 1), one_shorter + 1)
        one_longer = np.minimum(longer + (letter != letters[query, depth + 1]), as_long + 1)
        cells = np.minimum(np.stack((one_shorter, as_long, one_longer)), 2).astype(np.int8)
        own = (high - low == 1) & (low == query)
        stay = ~ends & ~own & (cells.min(axis=0) <= 1)
        query, low, high, cells = query[stay], low[stay], high[stay], cells[:, stay]
        depth += 1
    pairs = [np.concatenate(side) for side in zip(*found)] if found else [np.empty(0, np.int64)] * 2
    return pairs[0], pairs[1]


def near_words(rows: pa.Table) -> pa.RecordBatch:
    """Per word of some whole blocks: how many others are near, and the most frequent of them."""
    spelled = np.array(rows["spelled"].to_pylist(), dtype=np.str_)
    n, size, turned = (rows[c].to_numpy() for c in ("n", "size", "turned"))
    width = spelled.dtype.itemsize // 4
    letters = np.zeros((len(spelled), width + 2), np.uint32)
    letters[:, :width] = spelled.view(np.uint32).reshape(-1, width)
    lengths = (letters != 0).sum(axis=1)
    block = np.cumsum(np.concatenate(([True], (rows["half"].to_numpy()[1:] != rows["half"].to_numpy()[:-1])
                                      | (size[1:] != size[:-1]) | (turned[1:] != turned[:-1]))))
    words = np.array([w[::-1] if t else w for w, t in zip(spelled.tolist(), turned)], dtype=np.str_)
    order = np.lexsort((words, -n))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    near, best = np.zeros(len(n), np.int64), np.full(len(n), len(n))
    shorter = np.flatnonzero(lengths == size)
    first_half = size // 2
    for i in range(0, len(shorter), _WORDS_AT_ONCE):
        a, b = one_edit_pairs(letters, lengths, block, np.where(turned, size - first_half, first_half), shorter[i:i + _WORDS_AT_ONCE])
        # pairs that share the first half, too, were found there
        twice, at = turned[a], np.arange(int(first_half[a].max(initial=0)))
        from_end = [np.maximum(lengths[x][:, None] - 1 - at, 0) for x in (a, b)]
        same = (letters[a[:, None], from_end[0]] == letters[b[:, None], from_end[1]]) | (at >= first_half[a][:, None])
        a, b = a[~(twice & same.all(axis=1))], b[~(twice & same.all(axis=1))]
        longer = lengths[b] > size[b]  # found from the shorter word only
        a, b = np.concatenate((a, b[longer])), np.concatenate((b, a[longer]))
        near += np.bincount(a, minlength=len(n))
        np.minimum.at(best, a, place[b])
    some = np.flatnonzero(near)
    top = order[best[some]]
    return pa.RecordBatch.from_arrays([pa.array(words[some].tolist(), pa.string()), pa.array(near[some]), pa.array(n[top]), pa.array(words[top].tolist(), pa.string())],
                                      ["word", "n_near", "near_n", "near"])


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables of bounded size that split no block of two or more words; lone words are left out."""
    held, letters = [], 0

    def cut(last: bool) -> tuple[pa.Table | None, list[pa.RecordBatch]]:
        table = pa.Table.from_batches(held).combine_chunks()
        keys = [table[c].to_numpy() for c in ("size", "turned", "half")]
        differs = np.concatenate(([True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys]), [True]))
        end = len(table) if last else int(np.flatnonzero(differs[:-1])[-1])
        lone = differs[:-1] & differs[1:]
        return table.slice(0, end).filter(pa.array(~lone[:end])), table.slice(end).to_batches()

    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        letters += len(batch) * (int(batch.column("size")[-1].as_py()) + 3)
        if letters >= _LETTERS_AT_ONCE:
            table, held = cut(False)
            # a block that fills the bound alone is held until it ends
            letters = 0
            if len(table):
                yield table
    if held:
        table, held = cut(True)
        if len(table):
            yield table


def _nearest(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``near_n``, ``near`` per word and block in which it has near words."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            yield near_words(table)

    length = F.char_length("word")
    # a block holds words of some size and of one letter more: each word is in those of its own size and of one less
    sized = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
    turned = sized.select("n", "size", F.explode(F.array(F.lit(False), F.lit(True))).alias("turned"), "word")
    shared = F.when(F.col("turned"), F.col("size") - F.floor(F.col("size") / 2)).otherwise(F.floor(F.col("size") / 2)).cast("int")
    spelled = turned.withColumn("spelled", F.when(F.col("turned"), F.reverse("word")).otherwise(F.col("word")))
    dealt = spelled.select("size", "turned", F.substring("spelled", F.lit(1), shared).alias("half"), "spelled", "n")
    return (dealt.repartition("size", "turned", "half").sortWithinPartitions("size", "turned", "half", "spelled")
            .mapInArrow(of_task, "word string, n_near long, near_n long, near string"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each pass doubles the steps taken."""
    paths = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(paths.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        paths = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return paths


def group_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Frequent distinct words with the spelling that each is a variant of.

    Takes one row per occurrence (``word``).  Words of ``least_length`` (2 or more)
    characters and ``least_count`` occurrences count; nulls don't.  Two are near if one
    character inserted, deleted or replaced makes them equal.  Returns per word
    ``n``, ``n_near``, its ``form`` (the near word of largest n, the first in
    character order on a tie, if it is at least twice as frequent; else null),
    ``form_n``, and ``root``, where the chain of forms ends.
    """
    vocabulary = stored(words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                        .where(F.col("n") >= least_count), "vocabulary")
    found = _nearest(vocabulary).select("word", F.lit(None).cast("long").alias("n"), "n_near", F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")).alias("near"))
    alone = vocabulary.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(found.schema["near"].dataType).alias("near"))
    near = alone.unionByName(found).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
    leads = -F.col("near.n") >= 2 * F.col("n")
    forms = stored(near.select("word", "n", "n_near", F.when(leads, F.col("near.word")).alias("form"), F.when(leads, -F.col("near.n")).alias("form_n")), "spelling-forms")
    roots = _roots(forms.where(F.col("form").isNotNull()))
    return forms.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
