"""Each corpus operator against a plain statement of its rule, over small made-up texts."""

import hashlib
import math
import os
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from infra_analytics.llm import decontaminate, language_id, line_dedup, lm_score, packing, pii, quality_rules, simhash_dedup, substring_dedup, suffix_array, suffix_dedup
from infra_analytics.llm.cuckoo import CuckooFilter

WORD = re.compile("[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_substring_dedup(make_docs, odd_texts):
    first = {}
    for d, t in enumerate(odd_texts):
        w = words(t)
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), d)
    want = {}
    for d, t in enumerate(odd_texts):
        w = words(t)
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < d for j in range(i, i + 13)}
        want[d] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert {r[0]: tuple(r)[1:] for r in substring_dedup.drop_repeated_passages(make_docs(odd_texts)).collect()} == want


def test_suffix_dedup(make_docs, odd_texts):
    raw = [(t or "").encode() for t in odd_texts]
    count = Counter(b[i:i + 400] for b in raw for i in range(len(b) - 399))
    want = {}
    for d, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 399):
            if count[b[i:i + 400]] > 1:
                gone[i:i + 400] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        want[d] = (len(b), int(gone.sum()), spans, bytes(np.frombuffer(b, np.uint8)[~gone]))
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in suffix_dedup.drop_repeated_bytes(make_docs(odd_texts)).collect()} == want


def test_common_passages_do_not_gather_the_texts_around_them(make_docs):
    """Made-up texts around one line shorter than 400 bytes, and around one passage longer than that."""
    random = np.random.default_rng(7)

    def letters(n):
        return random.integers(97, 123, n, dtype=np.uint8).tobytes().decode()

    line, passage = letters(300), letters(600)
    # The signs beside what is common differ in every text, so that no two texts share more by chance.
    lines = [letters(350) + chr(40 + i) + line + chr(40 + i) + letters(350) for i in range(40)]
    passages = [letters(350) + chr(40 + i) + passage + chr(40 + i) + letters(350) for i in range(40)]
    common = suffix_dedup.slot_table(suffix_dedup.common_slots(make_docs(lines + passages)))
    held = Counter()
    for t in lines + passages:
        anchors, first, last, _ = suffix_dedup.find_anchors(np.frombuffer(t.encode(), np.uint8), 400, common)
        held.update((a, t[b:e + 400]) for a, b, e in zip(anchors.tolist(), first.tolist(), last.tolist(), strict=True))
    assert max(Counter(a for a, _ in held).values()) == 1
    shared = [t for (_, t), n in held.items() if n > 1]
    assert shared and all(t in passage for t in shared)

    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept).decode()) for r in suffix_dedup.drop_repeated_bytes(make_docs(lines + passages)).collect()}
    assert got == {i: (0, 0, t) for i, t in enumerate(lines)} | {40 + i: (600, 1, t.replace(passage, "")) for i, t in enumerate(passages)}


def test_passages_of_one_anchor_in_several_blocks(monkeypatch):
    random = np.random.default_rng(5)
    shared = random.integers(97, 123, 450, dtype=np.uint8).tobytes()
    passages = sorted((1, random.integers(97, 123, 60, dtype=np.uint8).tobytes() + shared) for _ in range(9)) + [(2, b"z" * 399 + b"y")]
    whole = suffix_dedup.repeated_starts(passages, 400)
    monkeypatch.setattr(suffix_dedup, "MAX_BLOCK", 1100)
    for a, b in zip(whole, suffix_dedup.repeated_starts(passages, 400), strict=True):
        assert a.tolist() == b.tolist()
    assert whole[0].sum() == 51 and not whole[-1].any()


def test_passages_longer_than_a_block(monkeypatch):
    random = np.random.default_rng(6)
    shared, *others = (random.integers(97, 123, n, dtype=np.uint8).tobytes() for n in (450, 2000, 900))
    passages = [(1, b"one repeated line\n" * 200), (2, others[0] + shared + others[1] + shared)]
    whole = suffix_dedup.repeated_starts(passages, 400)
    sizes = []
    monkeypatch.setattr(suffix_dedup, "MAX_BLOCK", 1100)
    monkeypatch.setattr(suffix_dedup, "suffix_array", lambda data, depth: sizes.append(len(data)) or suffix_array.suffix_array(data, depth))
    for a, b in zip(whole, suffix_dedup.repeated_starts(passages, 400), strict=True):
        assert a.tolist() == b.tolist()
    assert max(sizes) <= 1100 and whole[0].all() and whole[1].sum() == 2 * 51


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_suffix_array(letters):
    data = np.random.default_rng(letters).integers(97, 97 + letters, 500, dtype=np.uint8)
    raw = data.tobytes()
    array = suffix_array.suffix_array(data, len(data))
    assert array.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    shared = suffix_array.common_prefixes(data, array, 600)
    assert [shared[b] for b in array[1:]] == [len(os.path.commonprefix([raw[a:], raw[b:]])) for a, b in zip(array, array[1:])]


def test_simhash_groups(make_docs, odd_texts):
    prints = []
    for t in odd_texts:
        w = words(lower(t))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_dedup.near_duplicate_groups(make_docs(odd_texts)).collect()}
    assert got == dict(enumerate(zip(prints, group)))


def test_covering_masks_and_large_buckets(monkeypatch):
    masks = np.array(simhash_dedup.covering_masks(3), np.int64).view(np.uint64)
    random = np.random.default_rng(1)
    for _ in range(2000):
        change = np.uint64(sum(1 << int(b) for b in random.choice(64, 3, replace=False)))
        assert (masks & change == 0).any()
    near = np.unique(np.bitwise_or.reduce(np.uint64(1) << random.integers(0, 64, (60, 2), dtype=np.uint64), axis=1))
    mask = np.zeros(len(near), np.int64)
    near &= ~masks[0]
    near = np.unique(near)
    pairwise = simhash_dedup._bucket_links(mask[:len(near)], near, masks, 3)
    monkeypatch.setattr(simhash_dedup, "PAIRWISE", 1)
    looked_up = simhash_dedup._bucket_links(mask[:len(near)], near, masks, 3)
    assert [x.tolist() for x in pairwise] == [x.tolist() for x in looked_up] and len(pairwise[0])


def test_line_dedup_and_undo(spark, make_docs, odd_texts):
    def want(texts):
        holders = defaultdict(set)
        for d, t in enumerate(texts):
            for line in (t or "").split("\n"):
                holders[lower(line.strip(" \t\n\x0b\f\r"))].add(d)
        drop = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
        return {d: "\n".join(x for x in (t or "").split("\n") if drop.get(lower(x.strip(" \t\n\x0b\f\r")), d) == d) for d, t in enumerate(texts)}

    docs, more = make_docs(odd_texts), make_docs([(99, odd_texts[9]), (98, "this is the made-up line number 3")])
    index = line_dedup.LineIndex.empty(spark).insert(docs)
    assert {r.row_doc.doc_id: r.kept_text for r in line_dedup.clean(docs, index).collect()} == want(odd_texts)
    undone = index.insert(more).delete(more)
    assert {r.row_doc.doc_id: r.kept_text for r in line_dedup.clean(docs, undone).collect()} == want(odd_texts)


def test_cuckoo_filter():
    values = np.random.default_rng(2).integers(0, 2**63, 30_000, dtype=np.uint64)
    made = CuckooFilter.load(CuckooFilter.of(values[:20_000]).dump())
    assert made.has(values[:20_000]).all() and made.has(values[20_000:]).mean() < 0.01
    made.remove(values[:5000])
    assert made.has(values[5000:20_000]).all() and made.has(values[:5000]).mean() < 0.01


def test_decontamination(spark, make_docs):
    item = " ".join(f"item{i}" for i in range(40))
    near = item.replace("item39", "x").upper().replace(" ", ", ")
    far = " ".join(f"item{i}" if i % 6 else "y" for i in range(40))
    docs = make_docs(["a b c " + item + " d e", near, far, None, "", item[:60], "clean text " * 50])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, " "), (10, "short one")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.first_word) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(0, 7, 3), (1, 7, 0)}


def test_documents_shorter_than_an_item(spark, make_docs):
    words = [f"item{i}" for i in range(38)]
    docs = make_docs([" ".join(words[:36]), " ".join(words[2:]), " ".join(words[:20])])
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    assert {(r.doc_id, r.first_word, r.n_words, round(r.similarity, 2)) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(0, 0, 36, 0.94), (1, 0, 36, 0.94)}


def test_fingerprints_find_nearly_all_similar_windows():
    # Windows of 54 shingles that share 48 with an item: similarity 0.8.
    pairs = np.random.default_rng(1).integers(0, 2**64, (2, 5000, 54), dtype=np.uint64)
    pairs[1, :, :48] = pairs[0, :, :48]
    item, window = (decontaminate._simhashes(x.ravel(), np.arange(5000) * 54, 54) for x in pairs)
    assert (np.bitwise_count(item ^ window) <= decontaminate.RADIUS).mean() > 0.998
    index = decontaminate.ItemIndex([(1, "one two three four five six seven")])
    assert index.near(index.prints[0] ^ np.uint64(0x000F_001F_001F_001F)).tolist() == [0]


def test_packing_is_an_exact_cut(make_docs, odd_texts):
    from tokenizers import Tokenizer
    odd_texts = [*odd_texts, "<|endoftext|>", "a <|endoftext|><|endoftext|>\n b", "<|endoftext"]
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = packing.pack_documents(make_docs(odd_texts), folder, with_ids=True).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id])
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert dict(ids) == {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for d, t in enumerate(odd_texts)}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048


def test_token_ids_are_stored_in_the_room_they_need(make_docs, odd_texts):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as file:
        ranks = file.read()
    assert packing.id_type(ranks, {}) == "<u2" and packing.id_type(ranks, {"<far>": 1 << 16}) == "<u4"
    docs = make_docs(odd_texts)
    whole, small = ({(r.doc_id, r.start): r for r in packing.token_pieces(docs, ranks, {}, 2048, kind).collect()} for kind in ("<u4", "<u2"))
    assert all(len(r.ids) == 2 * r.length for r in small.values())
    full = packing.with_full_ids(packing.token_pieces(docs, ranks, {}, 2048, "<u2"), "<u2").collect()
    assert {(r.doc_id, r.start): r for r in full} == whole


def test_stored_documents_are_compressed_well(spark, make_docs):
    docs = make_docs([" ".join(f"{i * j % 9973:x}" for j in range(500)) for i in range(1, 200)])
    kept = corpus_pipeline.with_keys(spark, docs)
    assert kept.inputFiles() and all(".zstd." in name for name in kept.inputFiles())
    assert sorted(tuple(r) for r in kept.select("row.doc_id", "row.text").collect()) == sorted(tuple(r) for r in docs.select("doc_id", "text").collect())


def test_lm_scores(make_docs, odd_texts):
    texts = [(t or "").encode().split() for t in odd_texts]
    one, two = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip(t, t[1:]))
    for r in lm_score.score(make_docs(odd_texts)).collect():
        t, total = texts[r.doc_id], 0.0
        own, pairs = Counter(t), Counter(zip(t, t[1:]))
        for i, w in enumerate(t):
            chance = max(1, one[w] - own[w]) / max(1, sum(one.values()) - len(t))
            if i:
                seen = two[t[i - 1], w] - pairs[t[i - 1], w]
                chance = seen / (one[t[i - 1]] - own[t[i - 1]]) if seen else 0.4 * chance
            total += math.log(chance)
        assert r.n_words == len(t) and math.isclose(r.log_score, total, rel_tol=1e-4, abs_tol=1e-6)


def test_corpus_scores_use_two_words_of_history(spark, make_docs, tmp_path):
    make_docs(["a b c", "a b c", "x b d", "x b d", "a b d"]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: math.exp(r.log_score) for r in lm_score.corpus_scores(spark, str(tmp_path)).collect()}
    assert got == pytest.approx({0: 1 / 12, 1: 1 / 12, 2: 1 / 12, 3: 1 / 12, 4: 2 / 12 * 0.4 * 2 / 4})


def test_language_on_held_out_documents(spark, data_root):
    rows = language_id.language_predictions(spark, f"{data_root}/sf0.01").filter("held_out").join(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.95 * len(rows) > 0


def test_copies_fill_no_more_than_one_place_of_a_dictionary(make_docs):
    docs = make_docs([f"made-up text {i % 5}" for i in range(40)])
    assert len(set(language_id.learn_dictionaries(docs, sample_docs=3)["xx"].split(b"\n"))) == 3


def test_language_of_odd_texts(make_docs, odd_texts):
    got = {r.doc_id: r.lang_pred for r in language_id.predict(make_docs(odd_texts), {"a": b"word other line", "b": b"zzz"}).collect()}
    assert len(got) == len(odd_texts) and {d for d, x in got.items() if x == "und"} == {0, 1, 2, 12}


def test_quality_counts(make_docs, odd_texts):
    for r in quality_rules.judge(make_docs(odd_texts)).collect():
        text = odd_texts[r.row.doc_id] or ""
        w, lines = words(text), [x for x in text.split("\n") if words(x)]
        windows = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        repeated = {j for i in range(len(w) - 7) if windows[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.q.n_words, r.q.word_chars, r.q.n_dup_lines, r.q.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w)) and not (r.base_failed and r.kept)


def test_quality_agrees_with_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").selectExpr("doc_id", "quality good")
    rows = quality_rules.quality_verdicts(spark, f"{data_root}/sf0.01").filter("not base_failed").join(labels, "doc_id").collect()
    assert sum(r.kept == bool(r.good) for r in rows) >= 0.95 * len(rows) > 0


def test_personal_data(make_docs):
    # Made-up addresses and numbers.
    texts = ["mail a.b@c.example.com_x@y.org or 10.0.0.256 10.0.0.1.", "é 4111 1111 1111 1111, +1 (555) 010-9999", None, "", "1" * 3000, "a" * 50_000]
    got = {r.doc_id: {k: [(x.start, x.end) for x in r[k]] for k in pii.KINDS} for r in pii.find_personal_data(make_docs(texts)).collect()}
    none = dict.fromkeys(pii.KINDS, [])
    assert got == {0: none | {"email": [(5, 22), (22, 30)], "ip": [(45, 53)]}, 1: none | {"card": [(2, 21)], "phone": [(23, 40)]}, 2: none, 3: none, 4: none, 5: none}


def test_contexts_reveal_identifiers_but_no_refuted_ones(make_docs):
    # All numbers are made up for the test.
    def number(i, wrong):
        body = f"400000000000{i:03d}"
        digits = [int(c) for c in body[::-1]]
        total = sum(sum(divmod(2 * d, 10)) for d in digits[::2]) + sum(digits[1::2])
        return body + str((-total + wrong) % 10)

    texts = [f"paid with {number(i, 0)} tel +1 (20{i}) 555-0100 end" for i in range(9)]
    texts += [f"paid with {number(9, 1)} today", "tel +1 (299) 555-0100 170.106.47.218 end"]
    got = {r.doc_id: sorted((x.kind, x.start, x.end) for x in r.found or []) for r in pii.find_personal_data(make_docs(texts)).collect()}
    assert got == {i: [] for i in range(10)} | {10: [("phone", 7, 12)]}


def test_contexts_reveal_other_forms(make_docs):
    # All addresses and numbers are made up for the test.
    texts = [f"mail user{i}@example.org today, tel +49 30 12345{i:02d} now" for i in range(12)]
    texts += ["mail jo@host soon", "tel 030-1234567 again", "tel 12 times"]
    got = {r.doc_id: [tuple(x) for x in r.found] for r in pii.find_personal_data(make_docs(texts)).collect() if r.found}
    assert got == {12: [("email", 5, 12)], 13: [("phone", 4, 15)]}


def test_empty_tables(spark, make_docs):
    docs = make_docs(["x"]).filter("false")
    benchmark = docs.selectExpr("doc_id item_id", "text")
    index = line_dedup.LineIndex.empty(spark).insert(docs)
    for out in (substring_dedup.drop_repeated_passages(docs), suffix_dedup.drop_repeated_bytes(docs), simhash_dedup.near_duplicate_groups(docs), lm_score.score(docs),
                line_dedup.clean(docs, index), decontaminate.find_leaks(docs, benchmark), packing.pack_documents(docs, os.environ["TOKENIZER_DIR"]),
                language_id.predict(docs, language_id.learn_dictionaries(docs)), quality_rules.judge(docs), pii.find_personal_data(docs)):
        assert out.collect() == []


def test_pipeline_stages_tell_rows_apart_without_ids(spark, make_docs, tmp_path):
    a, b, c, item = (" ".join(f"{x}{i}" for i in range(60)) for x in ("a", "b", "c", "item"))
    docs = make_docs([(1, a), (1, b), (None, a), (None, c), (None, c), (2, item), (2, "x " + a)]).select("doc_id", "text", "n_chars")
    one_each = corpus_pipeline.keep_one_of_each_group(spark, docs.filter("doc_id is null or doc_id = 1"), str(tmp_path))
    assert sorted((r.text, r.doc_id) for r in one_each.collect()) == [(a, 1), (b, 1), (c, None)]
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs.unionByName(make_docs([(None, item)]).select(docs.columns)), str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted([a, b, a, c, c, "x " + a]) and clean.columns == docs.columns


def test_pipeline_keeps_clean_documents(spark, make_docs, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    out = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    kept = {r.doc_id for r in out.select("doc_id").distinct().collect()}
    assert 0.5 * docs.count() < len(kept) < docs.count()
    assert out.filter("octet_length(ids) != 4 * length").count() == 0
    make_docs([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_a_repeated_passage_is_settled_in_few_shards(spark, make_docs):
    docs = make_docs([(i, " ".join(f"w{j}" for j in range(400))) for i in range(30)]).select("doc_id", "text").repartition(30)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rows = {}
    for shards in (64, 512):
        spark.conf.set("spark.sql.shuffle.partitions", str(shards))
        rows[shards] = substring_dedup.repeated_windows(docs, 13).count()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert rows[512] < 30 * 388 / 4 and rows[512] < 2 * rows[64]


def test_dropping_few_documents_moves_no_texts(spark, make_docs, tmp_path):
    item = " ".join(f"item{i}" for i in range(20))
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = make_docs([item, "one two three four", "one two three four", "something else"])
    for stage, left in ((corpus_pipeline.keep_one_of_each_group, 3), (corpus_pipeline.drop_benchmark_leaks, 3)):
        kept = stage(spark, docs, str(tmp_path))
        assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString() and kept.count() == left


def test_leaks_equal_a_search_of_all_windows(spark, make_docs):
    random = np.random.default_rng(8)
    vocabulary = np.array([f"v{i}" for i in range(60)])
    items = [" ".join(random.choice(vocabulary, n)) for n in (12, 25, 40, 40, 4)]
    texts = []
    for item in items:
        for changes in range(5):
            own = item.split()
            for i in random.integers(0, len(own), changes):
                own[i] = "changed"
            texts.append(" ".join([*random.choice(vocabulary, 9), *own, *random.choice(vocabulary, 5)]))

    def shingles(own):
        size = min(5, len(own))
        return Counter(tuple(own[i:i + size]) for i in range(len(own) - size + 1))

    want = {}
    for d, t in enumerate(texts):
        for i, item in enumerate(items):
            a, n = shingles(item.split()), len(item.split())
            alike = [((a & b).total() / (a | b).total()) for s in range(max(0, len(t.split()) - n) + 1) for b in [shingles(t.split()[s:s + n])]]
            if max(alike) >= 0.8:
                want[d, i] = round(max(alike), 9)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in decontaminate.find_leaks(make_docs(texts), benchmark).collect()} == want


def test_documents_with_an_item_cost_little():
    words = [f"answer{i}" for i in range(60)]
    index = decontaminate.ItemIndex([(0, " ".join(words)), *((n, " ".join(f"q{n}w{i}" for i in range(n))) for n in range(15, 60))])
    document = np.frombuffer(" ".join(["word"] * 90 + words + ["word"] * 90).encode(), np.uint8)
    hashes, _, _ = decontaminate._shingles(document, np.array([0, len(document)]), 5)
    hits = np.flatnonzero(np.isin(hashes, index.known[5]))
    start = time.process_time()
    for _ in range(20):
        assert [(i, where) for i, _, where, _ in decontaminate._matches(hashes, hits, 5, index, 0.8)] == [(index.lengths[5][56][0], 90)]
    assert time.process_time() - start < 2


def test_items_with_a_common_opening_cost_little():
    opening = " ".join(f"answer{i}" for i in range(10))
    index = decontaminate.ItemIndex([(i, f"{opening} " + " ".join(f"q{i}w{j}" for j in range(15 + i % 40))) for i in range(8000)])
    document = np.frombuffer(f"{opening} and then something else entirely follows here {'word ' * 80}".encode(), np.uint8)
    hashes, _, _ = decontaminate._shingles(document, np.array([0, len(document)]), 5)
    hits = np.flatnonzero(np.isin(hashes, index.known[5]))
    start = time.process_time()
    for _ in range(200):
        assert len(hits) == 6 and not list(decontaminate._matches(hashes, hits, 5, index, 0.8))
    assert time.process_time() - start < 2


def test_long_texts_full_of_identifiers(make_docs):
    # Made-up addresses and numbers.
    one = "jo@host.example 10.0.0.1, 4111111111111111 "
    found = pii.find_personal_data(make_docs([one * 10_000])).first()
    for i, (kind, begin, end) in enumerate((("email", 0, 15), ("ip", 16, 24), ("card", 26, 42))):
        places = [(x.start, x.end) for x in found[kind]]
        assert places == [(begin + len(one) * k, end + len(one) * k) for k in range(10_000)]


def test_letters_decide_whether_a_text_has_a_language(make_docs):
    got = [r.lang_pred for r in language_id.predict(make_docs(["5\u00b2 \u00bd _", "\u00e9", "\u6f22"]), {"a": b"word"}).orderBy("doc_id").collect()]
    assert got == ["und", "a", "a"]


def test_registered_digests(spark, data_root):
    """Each query with a digest, over all documents, against the texts it stands for."""
    def sha(data):
        return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()

    tables = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    raw = {d: t.encode() for d, t in texts.items()}
    count = Counter(hash(b[i:i + 400]) for b in raw.values() for i in range(len(b) - 399))
    for r in suffix_dedup.byte_digests(spark, tables).collect():
        b = raw[r.doc_id]
        steps = np.zeros(len(b) + 1, int)
        for i in range(len(b) - 399):
            if count[hash(b[i:i + 400])] > 1:
                steps[i] += 1
                steps[i + 400] -= 1
        gone = np.cumsum(steps[:-1]) > 0
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(b), int(gone.sum()), spans, sha(np.frombuffer(b, np.uint8)[~gone].tobytes()))

    first = {}
    for d in sorted(texts):
        w = words(texts[d])
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), d)
    for r in substring_dedup.passage_digests(spark, tables).collect():
        w = words(texts[r.doc_id])
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < r.doc_id for j in range(i, i + 13)}
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), len(gone), sha(" ".join(x for j, x in enumerate(w) if j not in gone)))

    holders = defaultdict(set)
    for d, t in texts.items():
        for line in t.split("\n"):
            holders[lower(line.strip(" \t\n\x0b\f\r"))].add(d)
    drop = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
    for r in line_dedup.line_digests(spark, tables).collect():
        lines = texts[r.doc_id].split("\n")
        kept = [x for x in lines if drop.get(lower(x.strip(" \t\n\x0b\f\r")), r.doc_id) == r.doc_id]
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))

    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"}
    for r in pii.personal_data_spans(spark, tables).collect():
        assert r.n_email == len(re.findall(patterns["email"], texts[r.doc_id]))
    groups = {r.doc_id: r for r in simhash_dedup.simhash_components(spark, tables).collect()}
    assert groups.keys() == texts.keys() and all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) and groups[r.component_id].component_id == r.component_id for r in groups.values())
    assert decontaminate.benchmark_leaks(spark, tables).count() > 0
    assert {r.doc_id for r in packing.packed_pieces(spark, tables).select("doc_id").collect()} == texts.keys()
