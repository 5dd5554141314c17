"""Corpus operators against plain Python; all texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from resync.llm import (bpe, exact_dedup, gru, html_text, language, mixing, near_duplicates, quality,
                        sharding, simple8b, substring_dedup, token_files)
from resync.llm.queries import TOKENIZER_FILE
from resync.plans.components import components

WORD = r"[^\x20\x09-\x0D]+"
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "x " * 400), (904, "a b " * 60), (905, "A"),
       (906, "a"), (907, "It's DON'T, we'll. É é <|endoftext|>. 日本 \x00 12,5%"), (908, "a b c d"), (909, "A b\nc D"),
       (910, "H\u0331 T\u0308 W\u030a Y\u030a J\u030c H\u0331amza, J\u030cA"),
       (911, "TÜRKİYE CUMHURİYETİ. İ, Ünï. ÷. ÀÉÞß; \u05e9\u05bc. \ufb1d! Σς, DŽ.")]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    shared = [" ".join(rng.choice("abcdefg") for _ in range(25)) for _ in range(4)]
    found = list(ODD)
    for _ in range(15):
        base = [rng.choice("abcdefghijklmnop") * rng.randrange(1, 4) for _ in range(rng.choice([7, 20, 90]))]
        for _ in range(8):
            words = list(base)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = rng.choice(["new", rng.choice(shared)])
            found.append((len(found), " ".join(words)))
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "s" if i % 3 else None, "clash") for i, t in rows],
                                 "doc_id long, text string, source string, key string").repartition(4)


def test_exact_dedup_with_and_without_hash_collisions(docs, rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {i: (min(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    coarse = F.xxhash64("norm").bitwiseAND(F.lit(-(1 << 60)))
    for found in (exact_dedup.exact_dedup(docs), exact_dedup.exact_dedup(docs, capacity=9, key=coarse)):
        assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found.collect()} == want


def test_null_and_repeated_ids_stay_once_and_are_mixed_row_by_row(spark):
    rows = [(None, "a b", "s"), (None, "a  b", "s"), (None, "c d", "s"), (1, "c d", "s"), (1, "e f", "s"),
            (1, "e f", "s"), (2, "e f", "s"), (2, "g h", "s"), (3, None, "s")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    once = exact_dedup.drop_exact_copies(table)
    assert once.columns == table.columns
    assert Counter((r.doc_id, r.text and r.text.replace("  ", " ")) for r in once.collect()) == Counter(
        [(None, "a b"), (1, "c d"), (1, "e f"), (2, "g h"), (3, None)])
    # One source's target is its own size: each row is taken once.
    mixed = mixing.mix_documents(table, [1])
    assert Counter(map(tuple, mixed.collect())) == Counter(rows)


def test_quality_counts():
    def plain(text):
        words, seen, again, covered = re.findall(WORD, text or ""), set(), 0, set()
        windows = Counter(zip(words, words[1:], words[2:]))
        for i, window in enumerate(zip(words, words[1:], words[2:])):
            covered |= {i, i + 1, i + 2} if windows[window] > 1 else set()
        for line in (text or "").split("\n"):
            if re.search(WORD, line):
                again += line in seen
                seen.add(line)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)

    texts = [t for _, t in ODD] + ["a b\na b\n\n\n a b\n#x |<é>", "a b c a b c"]
    counts, _ = quality.text_counts(pa.array(texts, pa.string()))
    assert list(zip(*(counts[name].tolist() for name in quality.COUNTS))) == [plain(t) for t in texts]


@pytest.mark.parametrize("labels", [[1, 0], [0] * 4 + [1] * 9, [0] * 20 + [1], [1, 1, 1]])
def test_quality_model_of_few_labels(spark, labels):
    texts = {1: "the tree and the sky " * 20, 0: "buy %%% now ### " * 20}
    table = spark.createDataFrame([(i, texts[label], label) for i, label in enumerate(labels)], "doc_id long, text string, quality int")
    model = quality.train(table.select("doc_id", "text"), table)
    grams = quality.text_counts(pa.array([texts[1], texts[0]]))[1]
    good, bad = model.probability(grams)
    assert good > bad if 0 in labels else good == bad > 0.99


def test_long_texts_do_not_train(spark, monkeypatch):
    monkeypatch.setattr(quality, "LONGEST_TEXT", 50)
    monkeypatch.setattr(quality, "MAX_CHARS", 120)
    rows = [(i, "a" * (60 if i % 2 else 40), 1) for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    used = quality.training_texts(table, table, "doc_id", "text", "quality").collect()
    assert [len(r.text) for r in used] == [40] * 3


def test_quality_model_learns_held_out_labels(spark):
    rng = random.Random(1)
    make = lambda good: " ".join(rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("lmnrst") + ("" if good else "%%%") for _ in range(60))
    rows = [(i, make(i % 3), int(i % 3 > 0)) for i in range(240)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(labelled.select("doc_id", "text"), labelled.where("doc_id < 160"))
    kept = {r.doc_id for r in quality.quality_report(labelled, model).where("kept AND doc_id >= 160").collect()}
    assert kept == {i for i in range(160, 240) if i % 3}
    assert quality.keep_good(labelled, model).columns == labelled.columns


def test_bpe_and_token_files_match_the_library(spark, docs, rows, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer, definition = Tokenizer.from_file(path), bpe.read_definition(path)
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    found = bpe.decode_documents(bpe.encode_documents(docs, definition), definition).collect()
    assert {r.doc_id: r.ids for r in found} == want
    assert all(r.text == tokenizer.decode(r.ids, skip_special_tokens=False) for r in found)
    token_files.write_tokens(docs, definition, str(tmp_path / "t"), end_id=1)
    read = sorted(token_files.read_tokens(spark, str(tmp_path / "t")).collect())
    assert {r.doc_id: r.ids for r in read} == {i: ids + [1] for i, ids in want.items()}
    assert [r.start for r in read] == np.cumsum([0] + [r.n_tokens for r in read])[:-1].tolist()


@pytest.mark.parametrize("n", [0, 1, 61, 1024, 1025, 5000])
def test_simple8b_round_trip_with_escapes(n):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, 1 << rng.integers(1, 64, n).astype(np.uint64), dtype=np.uint64) if n else np.zeros(0, np.uint64)
    words, blocks, escaped = simple8b.encode(ids)
    assert (simple8b.decode(words, escaped) == ids).all() and blocks[-1] == len(words)


def test_main_text_of_an_unmarked_page():
    page = """<title>T</title><header><h1>Site</h1></header><div class="cookie-notice">We use the best of it all.</div>
      <h2>Title &amp; more</h2><p>This is the story of a man who was in the house with the dog, and it was good for the
      cat.<p>Short.<p>And so it was that the man had to go to the shop for the milk and the bread of the day.</p>
      <div id=comments><p>I think that this is the best of all the articles that I have read in the whole year.</div>"""
    assert html_text.main_text(page).split("\n") == [
        "Title & more", "This is the story of a man who was in the house with the dog, and it was good for the cat.", "Short.",
        "And so it was that the man had to go to the shop for the milk and the bread of the day."]
    assert [html_text.main_text(odd) for odd in ("", "<", "<p", "<a href='" * 2000)][:1] == [""]


STORY = "This is the story of a man who was in the house with the dog, and it was good for the cat."
REMARK = "I think that this is the best of all the articles that I have read in the whole of the year."


@pytest.mark.parametrize("page", [
    f'<div class="page has-sidebar"><p>{STORY}</div>', f'<div class="no-sidebar with-header"><p>{STORY}</div>',
    f'<div class="sidebar-layout"><article><p>{STORY}</article><p>{REMARK}</div>',
    f'<form id="page"><main><p>{STORY}</main></form>',
    f'<main><h1>News</h1><div id="sidebar-right"><article><p>{STORY}</article></div></main>'])
def test_main_text_inside_a_wrapper_named_after_its_layout(page):
    assert html_text.main_text(page).split("\n")[-1] == STORY


def test_short_blocks_beside_menus_and_footers_stay():
    menu = "<ul><li><a href=a>Home</a><li><a href=b>All about us</a></ul>"
    page = f"{menu}<h1>A title</h1><p>{STORY}<p>{STORY}<p>The end.</p><h3>More</h3>{menu}<footer>Imprint</footer>"
    assert html_text.main_text(page).split("\n") == ["A title", STORY, STORY, "The end."]


def test_columns_named_like_helpers_stay(spark):
    names = ["_first", "_mix", "_copies", "_copy", "_share", "_document", "_repeat"]
    table = spark.createDataFrame([(i, "a b c d e f", "s", *range(7)) for i in range(3)],
                                  "doc_id long, text string, source string, " + ", ".join(f"{n} long" for n in names))
    whole = (2, "a b c d e f", "s", *range(7))
    assert [tuple(r)[1:] for r in near_duplicates.drop_near_duplicates(table).collect()] == [whole[1:]]
    assert [tuple(r)[1:] for r in exact_dedup.drop_exact_copies(table).collect()] == [whole[1:]]
    assert [tuple(r)[1:] for r in mixing.mix_documents(table, [1]).collect()] == [whole[1:]] * 3


@pytest.mark.parametrize("page", [
    f'<article><p>{STORY}<div id="comments"><article><p>{REMARK}<p>{REMARK}</article></div></article>',
    f'<p>{STORY}<p>{STORY}<aside><article><p>{REMARK}</article></aside>'])
def test_articles_in_boilerplate_give_way_to_the_page_text(page):
    assert set(html_text.main_text(page).split("\n")) == {STORY}


@pytest.mark.parametrize("text", [
    "Вчера вечером жители города собрались на площади, чтобы обсудить новый план застройки старого квартала.",
    "Wczoraj wieczorem mieszkańcy miasta zebrali się na rynku, aby omówić nowy plan zabudowy starej dzielnicy, i to się udało.",
    "昨天晚上，市民们聚集在广场上，讨论旧城区的新建设计划。" * 4])
def test_main_text_of_an_unmarked_page_in_an_unlisted_language(text):
    links = "<a href=x>" + text + "</a>"
    page = f"<nav>{text}</nav><p>{text}<p>{text[:20]}<p>{text}</p><ul><li>{links}<li>{links}</ul>"
    assert html_text.main_text(page).split("\n") == [text, text[:20].strip(), text]


def test_sharding_moves_records_only_to_the_new_shard(docs):
    found = sharding.shard_documents(docs, [1, 2, 1]).toPandas()
    assert set(found.grown_shard[found.grown_shard != found["shard"]]) <= {3}
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in found.groupby("shard"))


def test_mix_comes_near_its_targets(docs, rows):
    found = mixing.mixing_plan(docs, [1, 2]).toPandas()
    assert dict(zip(found.doc_id, found["size"])) == {i: len(re.findall(WORD, t or "")) for i, t in rows}
    for _, part in found.groupby("source", dropna=False):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= part["size"].max()
    assert mixing.targets({"a": 10, "b": 90, None: 0}, [9, 1]) == {"a": 30.0, "b": 70.0, None: 0.0}


def test_network_gradients_and_languages(spark):
    weights = {k: v.astype(float) for k, v in gru.new_weights(2).items()}
    x, label, real = np.random.default_rng(1).integers(0, 256, (4, 3)), np.array([0, 1, 1]), np.ones((4, 3), bool)
    loss = lambda: -np.log(gru.probabilities(weights, x)[:, np.arange(3), label]).mean()
    for name, gradient in gru.gradients(weights, x, label, real).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weights[name][at] += 1e-4
        above = loss()
        weights[name][at] -= 2e-4
        assert (above - loss()) / 2e-4 == pytest.approx(gradient[at], rel=1e-3)
        weights[name][at] += 1e-4
    rng = random.Random(2)
    make = lambda i: " ".join(rng.choice([["the", "and", "with"], ["der", "und", "für"]][i % 2]) for _ in range(30))
    table = spark.createDataFrame([(i, make(i), ["en", "de"][i % 2]) for i in range(200)] + [(998, None, "en"), (999, "12", None)],
                                  "doc_id long, text string, lang string")
    found = language.identify(table, language.train(table.where("doc_id < 100"), steps=60)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: ["en", "de"][i % 2] for i in range(200)} | {998: "und", 999: "und"}


@pytest.mark.parametrize("bucket_rows", [5000, 3])
def test_repeated_passages_are_found_exactly(docs, rows, bucket_rows):
    seen, want, window = set(), {}, 8
    for i, text in sorted(rows, key=lambda r: r[0]):
        words, gone = re.findall(WORD, text or ""), set()
        for k in range(len(words) - window + 1):
            gone |= set(range(k, k + window)) if tuple(words[k:k + window]) in seen else set()
            seen.add(tuple(words[k:k + window]))
        want[i] = " ".join(w for k, w in enumerate(words) if k not in gone)
    found = substring_dedup.remove_repeats(docs, window=window, seed=4, bucket_rows=bucket_rows)
    assert {r.doc_id: r.kept_text for r in found.collect()} == want


def test_near_duplicate_groups_are_exact(docs, rows):
    sets = {}
    for i, text in rows:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.near_duplicates(docs, shingle_words=4, min_percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_long_lists_give_the_same_pairs_as_short_ones(spark, monkeypatch):
    rng = np.random.default_rng(9)
    base = rng.integers(0, 1 << 63, 400, np.uint64)
    sets = [np.unique(np.append(base[rng.random(400) < 0.93], rng.integers(0, 1 << 63, int(rng.integers(0, 30)), np.uint64)))
            for _ in range(60)]
    sketch = near_duplicates.sketches(sets, np.full(len(sets), near_duplicates.SKETCH_WORDS)).to_pylist()
    meeting = spark.createDataFrame([(i, s) for i, s in enumerate(sketch)], "node long, sketch array<long>")
    spots = spark.createDataFrame([(sig, i, len(sets[i]), i % 7 if i % 3 else i) for sig in range(3) for i in range(sig, 60)],
                                  "sig long, node long, size long, group long")
    near = lambda a, b: F.least(a, b) * 100 >= F.greatest(a, b) * 85
    found = []
    for short, tile in ((100, 9), (2, 1024), (2, 9)):
        monkeypatch.setattr(near_duplicates, "SHORT_LIST", short)
        monkeypatch.setattr(near_duplicates, "TILE", tile)
        found.append(sorted(map(tuple, near_duplicates.remaining_pairs(spots, near, meeting, 85).collect())))
    assert found[0] == found[1] == found[2] and 10 < len(found[0]) == len(set(found[0])) < 1500


def test_main_group_of_a_tie_is_the_lowest(spark):
    rows = [(sig, sig * 1000 + 37 * k) for sig in range(40) for k in range(5)]
    for order in (rows, rows[::-1]):
        found = near_duplicates.main_groups(spark.createDataFrame(order, "sig long, group long")).collect()
        assert {r.sig: r.main for r in found} == {sig: sig * 1000 for sig in range(40)}


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 3000, np.uint64) * np.uint64(2)
    sets = [base[rng.random(3000) < share] for share in (0, 0.01, 0.5, 0.97, 0.97, 1)]
    made = near_duplicates.sketches(sets, np.full(len(sets), 16))
    bits = made.flatten().to_numpy().reshape(len(sets), -1)
    for a, one in zip(sets, bits):
        for b, other in zip(sets, bits):
            assert np.bitwise_count((one ^ other).view(np.uint64)).sum() <= len(np.setxor1d(a, b))
    assert np.bitwise_count((bits[3] ^ bits[4]).view(np.uint64)).sum() > 100  # and they do tell sets apart


def test_long_sketches_of_unlike_length_bound_how_far_sets_differ(spark):
    rng = np.random.default_rng(3)
    base = near_duplicates.shingle_sets(pa.array([" ".join(map(str, range(6000)))]), 1)[0]
    sets = [base[:0], base[:50], *(base[rng.random(6000) < share] for share in (0.3, 0.65, 0.72, 0.72, 1))]
    words = near_duplicates.long_sketch_words(np.array(list(map(len, sets))))
    assert len(set(words)) > 3
    made = near_duplicates.sketches(sets, words).to_pylist()
    rows = [(len(np.setxor1d(sets[a], sets[b])), made[a], made[b]) for a in range(len(sets)) for b in range(len(sets))]
    pairs = spark.createDataFrame(rows, "differ long, sketch array<long>, lead_sketch array<long>")
    found = pairs.select("differ", near_duplicates.long_sketches_apart().alias("bits")).collect()
    assert all(r.bits <= r.differ for r in found)
    unlike = found[3 * len(sets) + 4]
    assert words[3] != words[4] and unlike.bits > 0.4 * unlike.differ  # enough to tell them apart


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(21)} | {(i, 100) for i in range(100, 120)}


def test_empty_table(spark, docs):
    none = docs.limit(0)
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    for found in (exact_dedup.exact_dedup(none), bpe.encode_documents(none, definition), mixing.mixing_plan(none, [1]),
                  sharding.shard_documents(none, [1]), substring_dedup.remove_repeats(none),
                  near_duplicates.near_duplicates(none)):
        assert found.count() == 0


def test_decoding_tasks_need_no_tokenizer(monkeypatch):
    class Encoded:
        schema = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))])

        def mapInArrow(self, task, schema):
            return task

    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    pieces = [bpe.load_tokenizer(definition).id_to_token(i) for i in (500, 600)]
    task = bpe.decode_documents(Encoded(), definition)
    monkeypatch.setattr(bpe, "load_tokenizer", None)
    found, = task([pa.record_batch({"ids": pa.array([[500, 600], None], pa.list_(pa.int32()))})])
    assert found.column("text").to_pylist() == [" ".join(pieces), ""]
