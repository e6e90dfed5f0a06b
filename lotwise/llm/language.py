"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds every substring of a sample of
labelled text.  A text is parsed greedily into the longest phrases that the
sample contains; the language that needs the fewest phrases describes the text
best.  Texts are read as the UTF-8 bytes of their letters, so any script has a
small alphabet.  Many text segments walk their automata in step, so each step is
a few array operations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_CHARACTERS = 24_000  # of labelled text per language
SAMPLE_DOCUMENTS = 60  # per language, expected
SEGMENT = 512
UNKNOWN = "und"
_GAP, _OTHER, _PAD = 0, 1, 2


def _letters(text: str) -> str:
    """Lower-case letters with single spaces between words."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def suffix_automaton(codes: list[int], alphabet: int) -> np.ndarray:
    """Transitions ``[state, code]`` of the automaton of all substrings; state 1 is the start, 0 is none."""
    moves: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [0, 0], 1
    for c in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(1)
        p = last
        while p and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.zeros((len(moves), alphabet), np.int32)
    for state, own in enumerate(moves):
        for c, target in own.items():
            table[state, c] = target
    return table


def fit_languages(docs: DataFrame, lang: str = "lang", doc_id: str = "doc_id", text: str = "text",
                  characters: int = SAMPLE_CHARACTERS, documents: int = SAMPLE_DOCUMENTS) -> dict:
    """Automata for every language of ``docs``, from about ``documents`` hash-chosen texts of each.

    At most ``characters`` of them are used, an equal share of each text.
    Rows without a language or text are ignored.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[lang]: r["count"] for r in known.groupBy(lang).count().collect()}
    if not sizes:
        return {"languages": []}
    chance = F.lit(1.0)
    for name, size in sizes.items():
        chance = F.when(F.col(lang) == name, F.lit(min(1.0, documents / size))).otherwise(chance)
    place = F.pmod(F.xxhash64(F.lit("language sample"), F.col(doc_id)), F.lit(1 << 30)) / float(1 << 30)
    share = max(200, 2 * characters // documents)
    sample: dict[str, list[str]] = {name: [] for name in sizes}
    for r in known.where(place < chance).select(lang, doc_id, F.substring(text, 1, 4 * share).alias("text")).orderBy(doc_id).collect():
        sample[r[lang]].append(_letters(r["text"])[:share])
    texts = {name: " ".join(parts)[:characters] for name, parts in sorted(sample.items())}
    samples = [np.frombuffer(t.encode(), np.uint8) for t in texts.values()]
    seen = np.setdiff1d(np.concatenate(samples), np.frombuffer(b" ", np.uint8))
    codes = np.full(256, _OTHER, np.uint8)
    codes[seen], codes[ord(" ")] = np.arange(3, 3 + len(seen)), _GAP
    tables, starts = [], []
    for sample in samples:
        table = suffix_automaton(codes[sample].tolist(), 3 + len(seen))
        shift = sum(map(len, tables))
        table = np.where(table > 0, table + shift, 0)
        table[:, _PAD] = np.arange(len(table)) + shift  # padding neither moves nor ends a phrase
        tables.append(table)
        starts.append(shift + 1)
    letters = np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool)
    # a phrase of a sample of n bytes tells about log n bits, so fewer phrases are due in a larger sample
    bits = np.log2([len(sample) + 2 for sample in samples])
    return {"languages": list(texts), "letters": letters, "codes": codes, "moves": np.concatenate(tables).astype(np.int32), "starts": np.array(starts), "bits": bits}


def letter_bytes(text: str, letters: np.ndarray) -> np.ndarray:
    """UTF-8 bytes of a text in lower case, with one space for each run of other characters than letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    inside = letters[points]
    kept = inside | np.append(True, inside[:-1])[:len(inside)]
    return np.frombuffer(np.where(inside, points, ord(" ")).astype("<u4")[kept].tobytes().decode("utf-32-le").encode(), np.uint8)


def count_phrases(model: dict, texts: list[str]) -> np.ndarray:
    """Phrases per text and language; each segment of ``SEGMENT`` bytes starts a new phrase."""
    parts, owner = [], []
    for i, text in enumerate(texts):
        own = model["codes"][letter_bytes(text, model["letters"])]
        rows = -(-len(own) // SEGMENT)
        grid = np.full(rows * SEGMENT, _PAD, np.uint8)
        grid[:len(own)] = own
        parts.append(grid.reshape(rows, SEGMENT))
        owner += [i] * rows
    steps = np.ascontiguousarray(np.concatenate([np.zeros((0, SEGMENT), np.uint8), *parts]).T)
    alphabet, moves = model["moves"].shape[1], model["moves"].ravel()
    total = np.zeros((len(texts), len(model["starts"])), np.int64)
    for k, start in enumerate(model["starts"]):
        state = np.full(steps.shape[1], start, np.int64)
        phrases = np.ones(steps.shape[1], np.int64)
        for codes in steps:
            after = moves[state * alphabet + codes]
            ended = np.flatnonzero(after == 0)
            phrases[ended] += 1
            again = moves[start * alphabet + codes[ended]]
            after[ended] = np.where(again == 0, start, again)
            state = after.astype(np.int64)
        np.add.at(total[:, k], owner, phrases)
    return total


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = model.value
        names = np.array([*fitted["languages"], UNKNOWN], object)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            start = 0
            while start < len(texts) and len(names) > 1:
                stop, held = start, 0
                while stop < len(texts) and (stop == start or held + len(texts[stop]) < 4_000_000):
                    held += len(texts[stop])
                    stop += 1
                ease = 1 / (np.maximum(count_phrases(fitted, texts[start:stop]), 1) * fitted["bits"])
                best[start:stop] = ease.argmax(axis=1)
                score[start:stop] = ease.max(axis=1) / ease.sum(axis=1)
                start = stop
            silent = np.array([not any(map(str.isalpha, t)) for t in texts], bool)
            best[silent], score[silent] = len(names) - 1, 0
            yield pa.record_batch({"doc_id": batch.column(0), "lang_pred": pa.array(names[best], pa.string()), "score": score})
    return run


def predict_languages(docs: DataFrame, model: dict, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; whole texts are parsed.

    ``score`` is the winning language's share of the inverse normalised phrase counts.
    Texts that are null or have no letter give ``und`` and 0; ties go to the
    language first in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(_predict(shared), "doc_id long, lang_pred string, score double"))
