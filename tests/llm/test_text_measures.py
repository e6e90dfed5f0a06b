"""Quality rules, secrets, languages, quality network, packing and token shards."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from corpora import odd_documents, prose

from lotwise.llm import language, packing, quality_cnn, quality_rules, secret_scan, token_shards, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("set TOKENIZER_DIR to the folder with tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_quality_measures_match_brute_force(spark):
    texts = [t for _, t in odd_documents()] + ["a b c d e " * 4, "x\nx\n\nx y\n#$ <a>", prose(3, 60)]
    got = quality_rules.apply_quality_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in got.collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {p for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for p in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines, r.n_symbols) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_good_texts_in_other_languages_are_kept(spark):
    texts = {
        "Russian": "Утром над рекой поднялся густой туман, и рыбаки долго ждали на берегу, пока солнце не прогреет воду. Старик рассказывал внукам о прежних "
                   "зимах, когда лёд держался до самого апреля, а дорога в соседнее село шла прямо через широкую замёрзшую реку мимо островов.",
        "Italian": "La mattina il sole illumina le case della piazza e gli abitanti aprono le finestre per far entrare aria fresca. Il fornaio prepara il pane "
                   "che i bambini mangiano con la marmellata, mentre i nonni parlano del raccolto e delle piogge che non sono ancora arrivate nella valle.",
        "Greek": "Το πρωί οι ψαράδες γύρισαν στο λιμάνι με γεμάτα δίχτυα και όλοι στο χωριό κατέβηκαν να αγοράσουν φρέσκο ψάρι. Τα παιδιά έτρεχαν στην άμμο, "
                 "ενώ οι γέροι κάθονταν στη σκιά του πλατάνου και μιλούσαν για τα ταξίδια που είχαν κάνει όταν ήταν νέοι στη θάλασσα."}
    rows = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    assert all(r.kept and r.n_words >= 40 - 3 for r in quality_rules.apply_quality_rules(rows).collect())
    listed = spark.createDataFrame([(1, prose(8, 60))], rows.schema)  # no function word at all
    assert not quality_rules.apply_quality_rules(listed).first().kept


def test_trigram_queries_name_what_a_match_must_hold():
    assert secret_scan.trigram_query("AKIA[A-Z0-9]{16,}") == [frozenset({"aki", "kia"})]
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    assert secret_scan.trigram_query("abc|xy") == []
    assert {frozenset({"gho", "ho_"}), frozenset({"ghp", "hp_"})} <= set(secret_scan.trigram_query("gh[op]_[a-z]+"))


def test_secret_spans(spark):
    # all credentials here are made up for the test
    text = "é PassWord = 'abc123XYZ' token: ab\nAKIA" + "Q7" * 8 + " " + "0f" * 13 + " ghp_" + "z1" * 18
    docs = spark.createDataFrame([(1, text), (1, "nothing"), (None, text), (2, None)], "doc_id long, text string")
    want = {("assign", text[s:e]) for s, e in [(2, 23)]} | {("access", "AKIA" + "Q7" * 8), ("hex", "0f" * 13), ("code_host", "ghp_" + "z1" * 18)}
    rows = secret_scan.find_secrets(docs).collect()
    assert len(rows) == 4
    for r in rows:
        assert {(s["kind"], r.text[s["start"]:s["end"]]) for s in r.secrets} == (want if r.text == text else set())


def test_languages_of_held_out_texts(spark):
    kinds = {"aa": "kri plo vant eskel ", "bb": "umo lairee ouné siaè "}
    rows = [(i, lang, " ".join(np.random.default_rng(i).permutation((words * 20).split()))) for i, (lang, words) in enumerate(list(kinds.items()) * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.fit_languages(docs.where("doc_id < 20"))
    odd = spark.createDataFrame([(100, None, None), (101, None, "12 !")], docs.schema)
    got = {r.doc_id: r for r in language.predict_languages(docs.union(odd), model).collect()}
    assert all(got[i].lang_pred == lang for i, lang, _ in rows)
    assert got[100].lang_pred == got[101].lang_pred == "und"


def test_languages_with_hundreds_of_letters_each(spark):
    def text(lang, seed):  # made up: 300 letters of their own per language, the last ones beyond the basic plane
        first = (0x4E00, 0x5E00, 0x20000)[lang]
        rng = np.random.default_rng(seed)
        return " ".join("".join(chr(first + int(c)) for c in rng.integers(0, 300, 4)) for _ in range(80))
    rows = [(i, f"lang{i % 3}", text(i % 3, i)) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    got = {r.doc_id: r.lang_pred for r in language.predict_languages(docs.where("doc_id >= 60"), language.fit_languages(docs.where("doc_id < 60"))).collect()}
    assert got == {i: lang for i, lang, _ in rows[60:]}


def test_no_language_to_learn(spark):
    docs = spark.createDataFrame([(1, None, "some text")], "doc_id long, lang string, text string")
    assert language.predict_languages(docs, language.fit_languages(docs)).first().lang_pred == "und"


def test_network_separates_held_out_texts():
    good = [prose(i, 40).encode() for i in range(120)]
    bad = [prose(i, 40).replace(" ", "$$ ").encode() for i in range(120)]
    net = quality_cnn.fit_network(good[:90] + bad[:90], [1] * 90 + [0] * 90, epochs=6)
    assert quality_cnn.probabilities(net, good[90:]).min() > 0.5 > quality_cnn.probabilities(net, bad[90:]).max()
    assert 0 <= quality_cnn.probabilities(net, [b""])[0] <= 1


def test_chunks_cover_every_byte():
    for size in (0, 1, 255, 256, 257, 449, 5000):
        text = bytes(i % 251 + 1 for i in range(size))
        chunks = quality_cnn.chunks_of(text)
        whole = b"".join(c[:quality_cnn.STEP].tobytes() for c in chunks[:-1]) + chunks[-1].tobytes()
        assert whole.rstrip(b"\0") == text


def test_every_token_lies_in_one_place(documents):
    pieces = packing.token_pieces(documents, tokenizer_path(), capacity=64).selectExpr("doc_id", "start", "doc_tokens", "octet_length(ids) / 4 AS length")
    rows = packing.pack(pieces, 64).toPandas()
    assert len(rows) == pieces.count()
    for _, held in rows.sort_values("offset").groupby("sequence_id"):
        assert held.offset.tolist() == [0, *held.length.cumsum()[:-1]] and held.length.sum() <= 64


@pytest.mark.parametrize("histogram, sequences", [({100: 1000}, 25), ({4096: 3, 1: 4096}, 4), ({3000: 10, 1000: 10, 90: 11}, 11), ({2000: 3}, 2), ({}, 0)])
def test_few_lengths_fill_their_sequences(histogram, sequences):
    packs = packing.plan_packs(histogram, 4096)
    assert sum(count for count, _ in packs) == sequences
    assert all(sum(lengths) <= 4096 for _, lengths in packs)
    placed = Counter()
    for count, lengths in packs:
        for length in lengths:
            placed[length] += count
    assert placed == histogram


def test_word_encoder_equals_the_tokenizer():
    encoder = tokens.WordEncoder(tokenizer_path())
    texts = [t for _, t in odd_documents()] + ["It's ΟΔΟΣ ½ İx Größe, a\x1cb!? 12ab", "<|endoftext|> x"]
    flat, first = encoder.encode(texts)
    want = [e.ids for e in encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [flat[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == want


def test_full_word_memory_keeps_the_first_words(monkeypatch):
    monkeypatch.setattr(tokens, "_MOST_WORDS", 6)
    encoder = tokens.WordEncoder(tokenizer_path())
    for text in ("the old house by the sea", "a green door and two windows", "the old door was green"):
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text])[0].tolist() == want
    assert list(encoder.index)[:3] == ["the", "old", "house"] and len(encoder.index) == len(encoder.sizes)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_slots_are_a_permutation(size):
    assert sorted(token_shards.slots(np.arange(size), size, key=3)) == list(range(size))


def test_shards_read_back_all_tokens(documents, tmp_path):
    index = token_shards.write_token_shards(documents, tokenizer_path(), tmp_path.as_uri(), length=32, per_shard=50)
    size = index.count()
    read = Counter(np.concatenate(list(token_shards.read_slots(tmp_path.as_uri(), 0, size, 32, 50))).tolist())
    flat, _ = tokens.WordEncoder(tokenizer_path()).encode([t for _, t in odd_documents()])
    want = Counter(flat.tolist())
    assert all(read[i] == n for i, n in want.items() if i != 2) and sum(read.values()) == size * 32
