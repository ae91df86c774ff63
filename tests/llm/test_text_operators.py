"""Text operators on small rows made up for the tests, against brute-force versions."""

import hashlib
import io
import itertools
import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from candlewick.llm import (byte_bpe, chat, decontaminate, exact_dedup, fm_index, language_id, quality, repeated_passages,
                            simhash, toxicity, warc)

DOCS = "doc_id long, text string, score int, row string"  # the last two clash with names that operators use
SYLLABLES = ["an", "be", "co", "du", "el", "fi", "go", "hu"]


def made_up_words(seed, count):
    draw = random.Random(seed)
    return ["".join(draw.choices(SYLLABLES, k=3)) for _ in range(count)]


def passage(seed, count=60):
    return " ".join(made_up_words(seed, count))


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "Ünder ÉCOLE straße"), (5, "ünder école straße"), (6, "a  b  c\n\n d "),
       (7, "it's they'll 12³ €5 你好 👩‍👩‍👧!"), (8, "word " * 3000), (8, "word " * 3000), (None, "no id"), (9, "NO ID")]


def docs(spark, rows):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in rows], DOCS)


def test_encoding_equals_the_tiktoken_library_and_decodes_back(spark):
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    out = byte_bpe.decode(byte_bpe.encode(docs(spark, ODD), ranks), ranks).collect()
    got = sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), r.decoded.decode()) for r in out)
    assert got == sorted((str(i), library.encode_ordinary(t or ""), t or "") for i, t in ODD)
    assert byte_bpe.encode(docs(spark, []), ranks).count() == 0


def test_texts_are_encoded_with_the_words_that_other_tasks_sent(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(byte_bpe, "KNOWN_WORDS", 50)
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(k, passage(k % 50, 40) + "\n\n  end ") for k in range(200)]
    table = docs(spark, rows).repartition(7, "doc_id")
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in byte_bpe.encode(table, ranks).collect()}
    assert got == {i: library.encode_ordinary(t) for i, t in rows}


def test_the_quality_score_can_take_another_name(spark):
    table, no_labels = docs(spark, [(1, "a text")]), spark.createDataFrame([], "doc_id long, quality int")
    scored = quality.score(table, *quality.learn(table, no_labels), "verdict").first()
    assert (scored.score, scored.verdict) == (7, 0.5)


def test_exact_duplicates_fold_only_ascii_case_and_keep_the_largest_id(spark):
    rows = ODD + [(20 + k, f"text {k % 7}") for k in range(40)]
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = {}
    for i, t in rows:
        groups.setdefault(fold(t), []).append(i)
    out = exact_dedup.exact_duplicates(docs(spark, rows), capacity=3).collect()
    expected = []
    for i, t in rows:
        ids = groups[fold(t)]
        keep = max((x for x in ids if x is not None), default=None)
        expected.append((i, keep, len(ids), i == keep, hashlib.sha256(fold(t).encode()).hexdigest()))
    assert sorted(map(tuple, out), key=str) == sorted(expected, key=str)
    assert exact_dedup.exact_duplicates(docs(spark, [])).count() == 0


def test_directory_splits_overfull_buckets(spark):
    addresses = spark.createDataFrame([(k << 60,) for k in range(-8, 8)], "address long")
    buckets = exact_dedup.directory(addresses, capacity=4).groupBy("bucket").count().collect()
    assert sorted(r["count"] for r in buckets) == [4, 4, 4, 4]
    assert all(r.bucket.startswith("2-") for r in buckets)


def slow_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    runs = [" ".join(found[k:k + 3]) for k in range(max(1, len(found) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_count_of_bits():
    for text in [t for _, t in ODD] + [passage(k, k) for k in range(1, 20)]:
        assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_ball_hashing_links_exactly_the_prints_within_two_bits(spark):
    draw = random.Random(4)
    base = [draw.getrandbits(63) for _ in range(12)]
    prints = sorted({p ^ (1 << a) ^ (1 << b) for p in base for a, b in itertools.combinations((0, 5, 9, 62), 2)} | set(base))
    found = simhash.components(simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")))
    component = {p: p for p in prints} | {r.node: r.component for r in found.collect()}
    group = {p: {p} for p in prints}
    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
            group[a] |= group[b]
            for x in group[b]:
                group[x] = group[a]
    assert component == {p: min(group[p]) for p in prints}
    with pytest.raises(ValueError, match="even"):
        simhash.links(spark.createDataFrame([(1,)], "fingerprint long"), max_distance=3)


def test_near_duplicates_group_blank_texts_and_copies(spark):
    text = passage(1, 300)
    out = simhash.near_duplicates(docs(spark, [(4, None), (3, " "), (9, text), (7, text.upper()), (8, passage(2, 300))]))
    assert {r.doc_id: r.component_id for r in out.collect()} == {4: 3, 3: 3, 9: 7, 7: 7, 8: 8}
    assert simhash.near_duplicates(docs(spark, [])).count() == 0


def test_fm_index_finds_every_occurrence():
    draw = np.random.default_rng(1)
    text = np.append(draw.integers(0, 4, 400), 0)
    index = fm_index.FMIndex(text, symbols=6)
    for length in (1, 2, 5):
        phrases = np.array(list(itertools.product((1, 2, 3, 6), repeat=length))[:200])
        low, high = index.search(phrases)
        for phrase, a, b in zip(phrases, low, high):
            expected = [k for k in range(len(text) - length) if (text[k:k + length] == phrase).all()]
            assert sorted(index.locate(np.arange(a, b))) == expected


def test_benchmark_passages_are_found_and_cut(spark):
    item, short = made_up_words(5, 14), ["tiny", "item"]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "Tiny, item!"), (3, None), (None, "no id"), (2, "Tiny, item!")],
                                      "item_id long, text string")
    rows = [(1, "Before: " + ", ".join(item[2:13]).upper() + " after."), (2, " ".join(item[:9])), (3, "a TINY item. tiny"),
            (4, None), (5, ""), (None, " ".join(item)), (1, "same id")]
    for portion_chars in (1 << 20, 60):  # all phrases at once, or in several portions
        found = decontaminate.find_passages(docs(spark, rows), benchmark, portion_chars=portion_chars)
        got = {(r.row.doc_id, r.text): (r.n_words, r.spans, r["items"]) for r in found.collect()}
        assert got[(1, rows[0][1])] == (13, [[1, 12]], ["1"])
        assert got[(2, rows[1][1])] == (9, [], [])
        assert got[(3, rows[2][1])] == (4, [[1, 3]], ["2"])
        assert got[(4, None)] == (0, [], []) and got[(5, "")] == (0, [], []) and got[(1, "same id")] == (2, [], [])
        assert got[(None, rows[5][1])] == (14, [[0, 14]], ["1"])
        cut = {(r.doc_id, r.text) for r in decontaminate.cut_passages(found).collect()}
        assert (1, "Before: \n after.") in cut and (3, "a \n. tiny") in cut and (4, None) in cut
    assert decontaminate.find_passages(docs(spark, []), benchmark).count() == 0


def test_shared_passages_are_found_whole(spark):
    shared = passage(50, 70)
    rows = [(k, f"{passage(100 + k, 80)} {shared} {passage(200 + k, 40)}") for k in range(6)]
    rows += [(10, passage(300, 400)), (11, None), (12, ""), (13, "same " * 400), (14, passage(50, 49)), (None, shared)]
    out = repeated_passages.shared_passages(docs(spark, rows)).collect()
    assert {r.doc_id: (r.start_word, r.end_word, r.n_words) for r in out} == {k: (80, 150, 70) for k in range(6)}
    assert all(r.other_id in range(6) and r.other_id != r.doc_id for r in out)
    assert repeated_passages.shared_passages(docs(spark, [])).count() == 0


def test_one_word_over_and_over_is_a_shared_passage_too(spark):
    rows = [(k, f"{passage(400 + k, 30)} {'again ' * 333}{passage(500 + k, 30)}") for k in range(3)]
    out = repeated_passages.shared_passages(docs(spark, rows)).collect()
    assert {(r.doc_id, r.start_word, r.end_word) for r in out} == {(k, 30, 363) for k in range(3)}


def test_passages_around_a_very_common_line_are_found(spark):
    line = passage(600, 45)
    rows = [(k, f"{passage(1000 + k, 20)} {passage(2000 + k // 2, 8)} {line} {passage(3000 + k, 30)}") for k in range(60)]
    rows += [(k, f"{passage(1000 + k, 20)} {line} {passage(3000 + k, 30)}") for k in range(60, 80)]
    out = repeated_passages.shared_passages(docs(spark, rows)).collect()
    assert {(r.doc_id, r.start_word, r.end_word, r.other_id) for r in out} == {(k, 20, 73, k ^ 1) for k in range(60)}


def test_one_document_keeps_each_shared_passage(spark):
    first, second = passage(820, 60), passage(821, 70)
    rows = [(1, f"{first} {passage(822, 30)}"), (2, f"{first} {second}"), (3, f"{second} {passage(823, 9)} {first}")]
    rows += [(k, f"{passage(830 + k, 10)} {second}") for k in range(4, 12)]
    cuts = {k: [] for k, _ in rows}
    for r in repeated_passages.shared_passages(docs(spark, rows)).collect():
        cuts[r.doc_id] += [tuple(c) for c in r.cuts]
    assert {k: sorted(c) for k, c in cuts.items()} == {
        1: [], 2: [(0, 60, 1)], 3: [(0, 70, 2), (79, 139, 1)]} | {k: [(10, 80, 2)] for k in range(4, 12)}


def test_what_a_document_repeats_itself_is_not_shared(spark):
    rows = []
    for k in range(4000, 4200, 10):
        line, own = passage(k, 45), passage(k + 1, 30)
        rows += [(k, f"{own} {line} {passage(k + 2, 20)} {own} {line} {passage(k + 3, 20)}"),
                 (k + 1, f"{passage(k + 4, 40)} {line} {passage(k + 5, 40)}")]
    assert repeated_passages.shared_passages(docs(spark, rows)).count() == 0


def test_shared_passages_equal_a_search_of_all_windows(spark):
    draw = random.Random(8)
    pieces = [made_up_words(700 + k, draw.choice((10, 26, 40, 55))) for k in range(12)]
    texts = {k: [w for _ in range(8) for w in draw.choice(pieces) + made_up_words(draw.random(), draw.choice((0, 0, 3)))]
             for k in range(40)}
    windows = lambda words: [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
    holders = {}
    for k, words in texts.items():
        for window in windows(words):
            holders.setdefault(window, set()).add(k)
    expected = {(k, start + n) for k, words in texts.items() for start, window in enumerate(windows(words))
                if len(holders[window]) > 1 for n in range(50)}
    out = repeated_passages.shared_passages(docs(spark, [(k, " ".join(words)) for k, words in texts.items()])).collect()
    assert {(r.doc_id, n) for r in out for n in range(r.start_word, r.end_word)} == expected


def test_language_model_tells_made_up_languages_apart(spark):
    letters = {"aa": "abcde", "bb": "vwxyz"}
    draw = random.Random(3)
    rows = [(k, " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(30)), lang)
            for k, lang in enumerate(["aa", "bb"] * 30)]
    table = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 !", "bb"), (92, "abc dab", None)], "doc_id long, text string, lang string")
    trees = language_id.learn(table)
    got = {r.doc_id: r.lang_pred for r in language_id.predict(table, trees).collect()}
    assert all(got[i] == lang for i, _, lang in rows)
    assert (got[90], got[91], got[92]) == ("und", "und", "aa")
    empty = language_id.learn(table.where("false"))
    assert {r.lang_pred for r in language_id.predict(table, empty).collect()} == {"und"}


def test_code_lengths_are_probabilities():
    trees = language_id.ContextTrees([("x", 0, 97, 3), ("x", 0, 98, 1), ("x", 1, 97 << 8 | 98, 2), ("x", 2, 97, 1), ("x", 3, 97, 1)])
    total = sum(2.0 ** -trees.cost(np.array([97 << 8 | b], np.uint64), 1)[0, 0] for b in range(256))
    assert 0.5 < total <= 1.01


@pytest.mark.parametrize(("module", "report", "label"), [(quality, "quality_report", "quality"), (toxicity, "toxicity_report", "toxic")])
def test_classifiers_rank_held_out_documents(spark, data_root, module, report, label):
    tables = os.path.join(data_root, "sf0.01")
    rows = getattr(module, report)(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in rows if r[label] == k] for k in (1, 0))
    assert np.mean([(a > b) + (a == b) / 2 for a in good for b in bad]) > 0.8
    assert all(0 <= r.score <= 1 for r in rows)


def test_classifiers_without_labels_still_score(spark):
    table, none = docs(spark, ODD), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality.score(table, *quality.learn(table, none)).collect()} == {0.5}
    assert {r.score for r in toxicity.score(table, *toxicity.learn(table, none)).collect()} == {0.0}


def test_archives_read_back_what_was_written(spark):
    # Made-up pages; 3 and 5 equal 1, and the address of 4 holds a line break.
    rows = [(1, "http://a.example/", "<p>é</p>"), (3, None, "<p>é</p>"), (5, "http://b.example/", "<p>é</p>"),
            (2, "http://c.example/", None), (4, "http://d.example/\r\nX: y", ""), (None, "http://e.example/", "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    out = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, archive_bytes=1)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in out.items()} == {
        1: ("response", None), 3: ("revisit", 1), 5: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2), None: ("response", None)}
    assert out[1].payload.decode() == "<p>é</p>" and out[5].payload is None and out[5].payload_bytes == 9
    apart = warc.read_archives(warc.write_archives(pages, min_bytes=1)).where("page_id = 4").first()
    assert apart.record_type == "response"
    assert warc.read_archives(warc.write_archives(pages.where("false"))).count() == 0


def test_damaged_records_are_refused():
    record = warc.build_record(1, "http://a.example/", b"payload", None, "2025-01-01T00:00:00Z")
    assert warc.parse_record(record)["payload"] == b"payload"
    for damaged in (record[:-5] + record[-4:], record.replace(b"payload", b"pay1oad"), record.replace(b"WARC/1.1", b"WARC/9.9")):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)
    with pytest.raises(ValueError, match="dictionary"):
        next(warc.read_frames(io.BytesIO(b"12345678")))


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user\nhi", "\\", "a\\n<\\|", "", "<\\s>\\\\"])
def test_control_strings_survive_the_template(text):
    turn, start, end = chat.format_turn(text, text)
    assert chat.read_turn(turn) == (text, text) and chat.unescape(turn[start:end]) == text
    assert turn.count("<|end|>") == 1 and "[INST]" not in turn and "</s>" not in turn


def test_events_fold_into_final_messages(spark):
    # A made-up log: a streamed answer that was thrown away, a later edit, and odd rows.
    events = [(1, 1, 1, "message", "user", "helo"), (1, 2, 2, "delta", "assistant", "bad"), (1, 2, 3, "regenerate", "assistant", None),
              (1, 2, 4, "delta", "assistant", "go"), (1, 2, 5, "delta", None, "od"), (1, 1, 6, "edit", "user", "hello"),
              (None, 1, 1, "message", None, None)]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    turns = chat.formatted_turns(log)
    got = {r.conv_id: r for r in chat.read_back(turns).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\nhello\nassistant\ngood\n").hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (2, 4, hashlib.sha256(b"good").hexdigest())
    assert got[None].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest()
    assert chat.read_back(chat.formatted_turns(log.where("false"))).count() == 0
    with pytest.raises(PythonException, match="unknown kind"):
        chat.formatted_turns(log.withColumn("kind", F.lit("typo"))).collect()


def test_pipeline_keeps_columns_and_drops_copies(spark, data_root):
    import corpus_pipeline

    tables = os.path.join(data_root, "sf0.001")
    before = spark.read.parquet(f"{tables}/documents.parquet")
    table = before
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert (table := stage(spark, table, tables)).columns == before.columns
    assert 0 < table.count() < before.count()
    assert corpus_pipeline.run(spark, tables).count() == table.count()


def test_without_labels_no_document_is_dropped_for_its_quality(spark, scratch):
    import corpus_pipeline

    one_sided = [(1, 1), (3, 1)]
    for number, labels in enumerate(([], one_sided)):
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/{number}/labels.parquet")
        table = docs(spark, ODD)
        kept = corpus_pipeline.keep_good_quality(spark, table, f"{scratch}/{number}")
        assert kept.columns == table.columns and kept.count() == len(ODD)


def test_copies_are_dropped_by_row_where_ids_repeat_or_are_missing(spark):
    import corpus_pipeline

    a, b, c, d = (passage(900 + k, 200) for k in range(4))
    rows = [(1, a), (2, a), (2, b), (1, c), (3, c), (3, c), (None, d), (None, d), (None, a)]
    for stage, expected in ((corpus_pipeline.drop_exact_copies, [(2, a), (2, b), (3, c), (None, d)]),
                            (corpus_pipeline.drop_near_copies, [(1, a), (2, b), (1, c), (None, d)])):
        out = stage(spark, docs(spark, rows), "")
        assert out.columns == ["doc_id", "text", "score", "row"]
        assert sorted(((r.doc_id, r.text) for r in out.collect()), key=str) == sorted(expected, key=str)
