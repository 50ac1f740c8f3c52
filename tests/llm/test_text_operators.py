"""Text operators against brute-force versions, on small invented rows with nulls, empty texts and repeats."""

from __future__ import annotations

import base64
import hashlib
import io
import math
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roomcast.llm import decontamination, language_id, near_duplicates, packing, repeated_bytes, sentence_spans
from roomcast.llm import subword_likelihood, surrogates, vector_search, warc
from roomcast.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, words string"     # "words" clashes with a name used inside


def prose(seed: int, n: int, syllables: str = "ka lo mi ne ru ta vo si") -> str:
    """Invented words in sentences of about eight."""
    r = random.Random(seed)
    words = ["".join(r.choices(syllables.split(), k=r.randint(2, 4))) for _ in range(n)]
    return " ".join(w + "." * (i % 8 == 7) for i, w in enumerate(words))


def frame(spark, texts, langs=None):
    return spark.createDataFrame([(i, t, (langs or {}).get(i), "x") for i, t in enumerate(texts)], DOCS)


def tokenizer(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates(spark):
    base = prose(1, 200)
    edited = base.replace(base.split()[50], "changed", 1)
    texts = [base, edited, base, base.upper(), prose(2, 200), None, "", "", "one", "one", prose(3, 200)]
    got = {r[0]: r[1] for r in near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10}
    kept = near_duplicates.keep_one_per_class(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "lang", "words"]
    assert sorted(r[0] for r in kept.collect()) == [0, 4, 5, 6, 7, 8, 10]
    assert near_duplicates.near_duplicate_classes(frame(spark, texts).limit(0)).count() == 0


def test_near_duplicates_that_share_a_passage_with_many_others(spark):
    shared = " ".join(f"common{i}" for i in range(200))
    texts = []
    for group in range(12):
        own = [f"own{group}x{i}" for i in range(90)]
        texts += [f"{shared} {' '.join(own)}", f"{shared} {' '.join(own[:40] + own[43:])}"]
    got = {r[0]: r[1] for r in near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i in range(24)}


def test_near_duplicates_that_resemble_only_a_late_original(spark):
    original = [f"word{i}" for i in range(450)]
    for case in range(3):
        texts = []
        for part in range(9):      # each copy has another ninth of the text mostly replaced
            copy = list(original)
            for i in range(50 * part, 50 * part + 48):
                copy[i] = f"case{case}copy{part}x{i}"
            texts.append(" ".join(copy))
        got = near_duplicates.near_duplicate_classes(frame(spark, [*texts, " ".join(original)])).collect()
        assert {r["class_id"] for r in got} == {0}


def test_near_duplicate_classes_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)      # so that large buckets are dealt to several tasks
    r = random.Random(11)
    shared, texts = prose(50, 160).split(), []
    for i in range(90):      # copies with so many edits that only some pairs are similar enough
        copy = list(shared)
        for at in r.sample(range(160), r.choice((4, 12, 20, 26))):
            copy[at] = f"edit{i}x{at}"
        texts.append(" ".join(copy))
    hashes = near_duplicates.WordHashes()
    words = [hashes.of(t) for t in texts]
    sketches = [near_duplicates.order_sketches(w) for w in words]
    want = list(range(90))
    for a in range(90):
        for b in range(a):
            if (sketches[a] == sketches[b]).any() and near_duplicates.alignment_similarity(words[a], words[b]) >= 0.8:
                low, high = sorted((want[a], want[b]))
                want = [low if c == high else c for c in want]
    got = dict(map(tuple, near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()))
    assert got == dict(enumerate(want))
    assert 1 < len(set(want)) < 90


def test_outlines_never_rule_out_a_match():
    r = random.Random(7)
    for _ in range(100):
        a, b = (np.array([r.randrange(30) for _ in range(r.randrange(1, 60))], np.uint64) for _ in "ab")
        x, y = (np.unpackbits(np.frombuffer(near_duplicates.outline(w), np.uint8)).astype(bool) for w in (a, b))
        assert max((x & ~y).sum(), (y & ~x).sum()) <= near_duplicates.banded_distance(a, b, 200)


def test_banded_distance_is_edit_distance():
    r = random.Random(5)
    for case in range(200):
        a, b = ([r.randrange(4) for _ in range(r.randrange(12))] for _ in "ab")
        if case % 2:
            shared = [r.randrange(4) for _ in range(40)]
            a, b = shared + a + shared, shared + b + shared
        d = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            d, old = [i], d
            for j, y in enumerate(b, 1):
                d.append(min(old[j] + 1, d[-1] + 1, old[j - 1] + (x != y)))
        for limit in (2, 20):
            want = d[-1] if d[-1] <= limit else None
            assert near_duplicates.banded_distance(np.array(a, np.uint64), np.array(b, np.uint64), limit) == want


def test_components(spark):
    links = [(i, i + 1) for i in range(20)] + [(40, 30), (41, 40), (7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()))
    assert {k: got[k] for k in got if k != got[k]} == {**{i: 0 for i in range(1, 21)}, 40: 30, 41: 30}


def test_packing(spark):
    from tokenizers import Tokenizer

    rank_file = tokenizer("byte_bpe_50k.tiktoken")
    texts = [None, "", "short", prose(1, 3000), "  spaced \n\n out ", "<|endoftext|> é 漢字", "a <|endoftext|>b"] + [prose(i, i * 7) for i in range(2, 60)]
    docs = frame(spark, texts)
    rows = packing.tokenised_pieces(docs, rank_file).orderBy("doc_id", "piece").collect()
    exact = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for i, t in enumerate(texts):
        mine = [r for r in rows if r["doc_id"] == i]
        ids = np.frombuffer(b"".join(r["ids"] for r in mine), "<u4").tolist()
        assert ids == [*exact.encode(t or "", add_special_tokens=False).ids, packing.SEPARATOR]
        assert all(r["length"] == 1024 for r in mine[1:]) and all(r["start"] + r["length"] <= len(ids) for r in mine)
    placed = packing.pack_documents(docs, rank_file).collect()
    assert len(placed) == len(rows)
    sequences = {}
    for r in placed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024
    assert len(sequences) <= math.ceil(sum(r["length"] for r in rows) / 1024) + 3


@pytest.mark.parametrize("choose", ["residual_norm", "dot_product"])
def test_plan_keeps_every_capacity(choose):
    r = random.Random(3)
    histogram = {n: r.randint(1, 9) for n in range(1, 101, 3)}
    capacity = packing.Capacity(tokens=100, documents=3, attention=8000 if choose == "dot_product" else 10000, choose=choose)
    histogram = {n: c for n, c in histogram.items() if n * n <= capacity.attention}
    bins, seen = {}, Counter()
    for length, first, end, copies, sequence, _ in packing.plan_sequences(histogram, capacity):
        for rank in range(first, end):
            bins.setdefault(sequence + (rank - first) // copies, []).append(length)
            seen[length] += 1
    assert seen == histogram
    assert all(sum(b) <= 100 and len(b) <= 3 and sum(x * x for x in b) <= capacity.attention for b in bins.values())


def test_language_id(spark):
    sounds = {"aa": "ka lo mi ne ru", "bb": "sch pf ung heit ge", "cc": "eau oux ier ère"}
    texts = [prose(i, 60, sounds[lang]) for i in range(40) for lang in sounds]
    langs = {i: list(sounds)[i % 3] for i in range(len(texts))}
    docs = frame(spark, [*texts, None, "", "123 !"], langs)
    model = language_id.fit_language_model(docs.where("doc_id % 4 != 0"))
    got = {r["doc_id"]: r["language"] for r in language_id.predict_language(docs, model).collect()}
    assert all(got[i]["lang"] == langs[i] and 0 <= got[i]["score"] <= 1 for i in langs if i % 4 == 0)
    assert {got[i]["lang"] for i in range(len(texts), len(texts) + 3)} == {"und"}
    nothing = language_id.fit_language_model(docs.limit(0))
    assert nothing.predict("word") == ("und", 1.0)


def test_decontamination(spark):
    items = [prose(i, 40, "ba be bi bo bu da de") for i in range(5)]
    near = items[1].split()
    near[20] = "other"
    texts = [prose(9, 100) + " " + items[0].upper() + " " + prose(8, 50), " ".join(near), prose(7, 300), None, "", items[2][:60]]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (None, items[3]), (0, items[0])], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in decontamination.benchmark_matches(frame(spark, texts), benchmark).collect()}
    assert set(got) == {(0, 0)}    # one changed word of 40 leaves 31 of 41 shingles
    assert got[0, 0]["start_word"] == 100 and got[0, 0]["similarity"] == 1
    clean = decontamination.without_benchmark(frame(spark, texts), benchmark)
    assert clean.columns == ["doc_id", "text", "lang", "words"] and sorted(r[0] for r in clean.collect()) == [1, 2, 3, 4, 5]


def test_surrogates(spark):
    # Made-up people, addresses and credentials.
    texts = ["Mr John Smith wrote to Bob.Lee@corp.com, then Mr Smith to bob.lee@corp.com.", "Call +1 (212) 555-0100 or 10.1.2.3 now",
             "card 4111 1111 1111 1111 password=hunter2hunter2", "nothing here 12 34", None, ""]
    rows = surrogates.replace_personal_data(frame(spark, texts), "key").orderBy("doc_id").collect()
    assert [r["text"] for r in rows[3:]] == texts[3:]
    pairs = {e["entity"]: e["surrogate"] for r in rows for e in r["replaced"] or []}
    assert len(pairs) == 8 and all(a.lower() != b.lower() for a, b in pairs.items())
    assert pairs["Bob.Lee@corp.com"].lower() == pairs["bob.lee@corp.com"]
    assert pairs["Mr John Smith"].split()[-1] == pairs["Mr Smith"].split()[-1]
    digits = [int(c) for c in pairs["4111 1111 1111 1111"] if c.isdigit()]
    assert sum(d if i % 2 else (2 * d - 9 * (d > 4)) for i, d in enumerate(digits)) % 10 == 0
    assert all(e not in r["text"] for r in rows[:3] for e in pairs)
    many = spark.range(3000).selectExpr("id doc_id", "concat('10.0.', id div 250, '.', id % 250) text")
    assert surrogates.replace_personal_data(many, "key").select("text").distinct().count() == 3000


def test_surrogates_of_similar_addresses_differ(spark):
    # Made-up addresses and numbers.
    locals_ = [*"abcdeiou", "ax", "ex", "ix", "ox", "ux", "bob"]
    texts = [f"{name}@{host}" for name in locals_ for host in ("foo.com", "foo.com.example", "foo.com.test", "example.com")]
    texts += ["Dr Jane Miller", "078-05-1120"]
    rows = surrogates.replace_personal_data(frame(spark, texts), "key").collect()
    assert len({r["text"] for r in rows}) == len(texts)
    assert all(r["text"] != texts[r["doc_id"]] for r in rows)      # it may equal another entity of the same kind


def test_surrogates_of_names_without_a_title(spark):
    # Made-up people.
    texts = ["Mr John Smith wrote. Smith then left, said SMITH's friend John to Smithson.", "Smith is free here", "Frau Groß, Groß"]
    rows = surrogates.replace_personal_data(frame(spark, texts), "key").orderBy("doc_id").collect()
    john, smith = rows[0]["replaced"][0]["surrogate"].split()[1:]
    assert "Smith" != smith and "John" != john
    assert rows[0]["text"] == f"Mr {john} {smith} wrote. {smith} then left, said {smith.upper()}'s friend {john} to Smithson."
    assert len(rows[0]["replaced"]) == 4 and rows[1]["text"] == texts[1]
    assert "Groß" not in rows[2]["text"] and len(set(rows[2]["text"][5:].split(", "))) == 1


def test_nearest_neighbours(spark):
    r = np.random.default_rng(1)
    vectors = r.standard_normal((600, 24))
    vectors[300:420] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (1050, [1.0, 2.0])]
    got = {}
    for x in vector_search.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0").collect():
        got.setdefault(x["query_id"], {})[x["rank"]] = x["vec_id"]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert set(got) == set(range(0, 600, 50))
    for q, found in got.items():
        score = np.round(unit @ unit[q], 12)
        score[q] = -9
        assert [found[k] for k in range(1, 6)] == np.lexsort((np.arange(600), -score))[:5].tolist()


def test_sentence_spans(spark):
    passage = prose(4, 60)
    texts = [prose(1, 40) + "\n" + passage, prose(2, 40) + "\n" + passage + "\n" + prose(3, 40), prose(5, 90), None, "", "The. The. The."]
    got = {r["doc_id"]: r for r in sentence_spans.remove_repeated_spans(frame(spark, texts)).collect()}
    assert all(got[i]["text"] == texts[i] for i in (0, 2, 3, 4, 5))
    assert got[1]["text"].split() == (prose(2, 40) + "\n" + prose(3, 40)).split()
    assert "".join(sentence_spans.sentences(passage * 3)) == passage * 3


def test_runs_that_occur_once_are_known_by_their_hash_alone(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(sentence_spans, "staged", lambda df, job: stored.append(df) or df)
    sentence_spans.remove_repeated_spans(frame(spark, [prose(1, 60), prose(2, 60), prose(1, 60)]))
    _, repeated, matches = stored
    assert repeated.columns == ["run"]
    assert {r["id"] for r in matches.collect()} == {0, 2}


def test_sentence_spans_of_repeated_ids(spark):
    passage, other = prose(4, 60), prose(5, 60)
    rows = [(1, passage), (1, passage), (1, other), (2, other + "\n" + passage), (2, None), (None, passage)]
    got = sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in got) == sorted([(1, passage), (1, passage), (1, other), (2, ""), (2, "")])


def test_sentence_spans_equal_those_of_a_plain_search(spark):
    r = random.Random(21)
    pool = [prose(600 + i, 9) + ".\n" for i in range(25)]
    texts = ["".join(pool[(at + k) % 25] for k in range(r.randrange(3, 9)) for at in [start]) + prose(900 + i, 30)
             for i, start in enumerate(r.randrange(25) for _ in range(40))]
    parts = [sentence_spans.sentences(t) for t in texts]
    seen, gone = set(), [set() for _ in texts]
    for doc, sentences in enumerate(parts):
        words = [s.lower().replace(".", " ").split() for s in sentences]
        for first in range(len(words)):
            end = first + sentence_spans.SENTENCES
            while end < len(words) and sum(map(len, words[first:end])) < sentence_spans.WORDS:
                end += 1
            run = tuple(w for s in words[first:end] for w in s)
            if end > len(words) or len(run) < sentence_spans.WORDS or not words[first]:
                continue
            if run in seen:
                gone[doc].update(range(first, end))
            seen.add(run)
    got = {row["doc_id"]: row for row in sentence_spans.remove_repeated_spans(frame(spark, texts)).collect()}
    for doc, sentences in enumerate(parts):
        assert got[doc]["text"] == "".join(s for i, s in enumerate(sentences) if i not in gone[doc])
        assert (got[doc]["n_sentences"], got[doc]["n_removed"]) == (len(sentences), len(gone[doc]))
    assert any(gone)


def test_passages_repeated_within_a_sentence(spark):
    plain = lambda seed, n: prose(seed, n).replace(".", "")
    texts = []
    for i in range(40):      # 50 words after lead-ins of different lengths, without any punctuation
        passage = plain(100 + i, 50)
        texts += [f"{plain(200 + i, 30)} {passage} {plain(300 + i, 30)}", f"{plain(400 + i, 31 + i % 12)} {passage} {plain(500 + i, 25)}"]
    got = {r["doc_id"]: r for r in sentence_spans.remove_repeated_spans(frame(spark, texts)).collect()}
    for i in range(40):
        assert got[2 * i]["text"] == texts[2 * i]
        left = got[2 * i + 1]["text"]
        assert len(texts[2 * i + 1].split()) - len(left.split()) >= 20
        assert left.startswith(plain(400 + i, 31 + i % 12)) and left.endswith(plain(500 + i, 25))


def test_repeated_bytes(spark):
    shared, copy = prose(1, 150), prose(6, 120)
    texts = [prose(2, 80) + shared, shared[3:900] + prose(3, 80), copy, copy, shared[100:498], "é" * 900, None, "", prose(4, 200), "short"]
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    got = {r["doc_id"]: r for r in repeated_bytes.remove_repeated_bytes(frame(spark, texts)).collect()}
    for k, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if count[d[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        assert bytes(got[k]["kept"]) == bytes(b for b, g in zip(d, gone) if not g)
        assert (got[k]["n_removed"], got[k]["n_spans"]) == (sum(gone), len([x for x in bytes(gone).split(b"\0") if x]))


def test_a_bucket_reports_few_rows_however_many_documents_it_meets():
    docs, places = np.repeat(np.arange(3000), 2), np.tile([7, 3], 3000)
    bucket = pd.DataFrame({"keys": [np.zeros(6000, np.uint64).tobytes()], "docs": [docs.tobytes()], "places": [repeated_bytes.packed(places)],
                           "known_docs": [b""], "known_places": [b""]})
    found = repeated_bytes._shared(np.uint64, 5)(bucket)
    assert sorted(found["part"]) == list(range(5))
    marks = pd.concat(repeated_bytes._gathered(rows) for _, rows in pd.concat([found, found]).groupby("part"))
    assert sorted(marks["id"]) == list(range(3000))
    assert all(repeated_bytes.unpacked([m]).tolist() == [3, 3, 7, 7] for m in marks["marks"])


def test_difference_cover_has_every_difference():
    cover = repeated_bytes.difference_cover()
    assert {(a - b) % repeated_bytes.PERIOD for a in cover for b in cover} == set(range(repeated_bytes.PERIOD))


def test_lattice_sums_all_segmentations():
    lattice = subword_likelihood.PieceLattice(["▁", "▁a", "a", "b", "ab", "aba"])
    score = dict(zip([*lattice.pieces, "?"], lattice.scores))

    def total(word: str) -> float:
        if not word:
            return 1.0
        found = sum(math.exp(score[word[:n]]) * total(word[n:]) for n in range(1, len(word) + 1) if word[:n] in lattice.pieces)
        return found + (0 if word[0] in lattice.pieces else math.exp(score["?"]) * total(word[1:]))

    words = ["a", "ababa", "zab", "bbb"]
    got, used = lattice.likelihoods(words, np.ones(4))
    assert np.allclose(np.exp(got), [total("▁" + w) for w in words])
    assert used.sum() >= len(words)


def test_lattice_of_a_very_long_word(monkeypatch):
    lattice = subword_likelihood.PieceLattice(["▁", "▁a", "a", "b", "ab", "aba"])
    words = ["ab" * 5000, "abz", "a"]
    got, used = lattice.likelihoods(words, np.ones(3))
    assert np.isfinite(got).all() and used.sum() > 3000
    short = ["abazb" * 4, "b" * 20, "ab"]
    kept = lattice.likelihoods(short, np.ones(3))
    monkeypatch.setattr(subword_likelihood, "LATTICE", 10)      # as if these words were very long
    for a, b in zip(kept, lattice.likelihoods(short, np.ones(3))):
        assert np.allclose(a, b)


def test_document_likelihoods(spark):
    texts = [prose(i, 50) for i in range(20)] + [None, "", "A a b é"]
    got = {r["doc_id"]: r for r in subword_likelihood.score_documents(
        frame(spark, texts), "doc_id % 5 != 1", tokenizer("piece_bpe_32k.model")).collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    count = Counter(w for i, t in enumerate(tokens) if i % 5 != 1 for w in t)
    total = sum(count.values())
    for i, t in enumerate(tokens):
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(t), sum(count[w] > 0 for w in t), total)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((count[w] + .5) / (total + .5 * (len(count) + 1))) for w in t))
        assert -math.inf < got[i]["score"] < 0


def test_kinds_of_text_raise_held_out_likelihoods(spark):
    sounds = {"a": "ka lo mi ne", "b": "ru ta vo si", None: "zu pe gi do"}
    texts = [prose(i, 80, [*sounds.values()][i % 3]) for i in range(60)]
    docs = frame(spark, texts, {i: [*sounds][i % 3] for i in range(60)})
    score = lambda kind: {r["doc_id"]: r["score"] for r in subword_likelihood.score_documents(
        docs, "doc_id % 5 != 1", tokenizer("piece_bpe_32k.model"), kind_col=kind).collect()}
    plain, by_kind = score(None), score("lang")
    assert all(by_kind[i] > plain[i] for i in range(1, 60, 5))
    empty = subword_likelihood.score_documents(docs.limit(0), "true", tokenizer("piece_bpe_32k.model"), kind_col="lang")
    assert empty.count() == 0


def test_warc_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", "<p>one</p>\r\n\r\nWARC/1.1 no record"), (2, "http://b/\r\nX: y", "same é"), (3, None, "same é"), (4, "u", None), (5, "u", "")]
    path = f"file://{tmp_path}/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {int(r["record_id"][10:-1]): r for r in warc.read_archives(spark, path).collect()}
    assert {k: r["record_type"] for k, r in rows.items()} == {1: "response", 2: "revisit", 3: "response", 4: "revisit", 5: "response"}
    assert bytes(rows[1]["payload"]).decode() == pages[0][2] and rows[2]["refers_to"] == "<urn:page:3>" and rows[2]["payload"] is None
    revisits = warc.read_archives(spark, path).where("record_type = 'revisit'")
    assert revisits.count() == 2
    assert warc.read_archives(spark, path, payload=False).where("payload IS NOT NULL").count() == 0


def test_filtered_records_are_not_decoded():
    record = b"WARC/1.1\r\nWARC-Type: %s\r\nContent-Length: 10\r\n\r\nA: b\r\n\r\n\xff\xfe\r\n\r\n"
    data = record % b"response" + record % b"request"
    assert [h["warc-type"] for h, _ in warc.records(io.BytesIO(data), [("warc-type", {"request"})])] == ["request"]
    with pytest.raises(ValueError):
        list(warc.records(io.BytesIO(data[:60])))


def test_base32_sha1(spark):
    got = spark.createDataFrame([("abc",)], "t string").select(warc.base32_sha1(F.col("t"))).first()[0]
    assert got == base64.b32encode(hashlib.sha1(b"abc").digest()).decode()


def test_repeated_bytes_are_hashed_in_small_portions():
    """Each byte hashed takes several numbers of memory, so a task must not take a whole batch at once."""
    import pandas as pd

    from roomcast.llm.repeated_bytes import _chunks

    batch = pd.DataFrame({"id": range(80), "text": ["x" * 100_000] * 80})
    portions = [(len(ids), sum(map(len, data))) for ids, data, _ in _chunks(batch)]
    assert sum(n for n, _ in portions) == 80
    assert max(size for _, size in portions) <= (2 << 20) + 100_000
