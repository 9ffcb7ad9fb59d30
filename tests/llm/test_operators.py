"""Each operator on small rows made up for the test, against brute force, a round trip or held-out accuracy."""

import json
import os
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barwright.llm import decontamination, lm_scoring, neighbours, packing, quality, repeated_text, simhash, token_shards, toxicity
from barwright.llm.attention import BEFORE
from barwright.llm.blocks import unpack
from barwright.llm.components import local_components
from barwright.llm.main_text import main_text, train_tagger
from barwright.llm.page_layouts import labelled_page
from barwright.llm.tokens import TextEncoder, read_tokenizer

WORDS = "stone river cloud table green quiet seven market north paper window garden little copper bridge".split()


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS) + str(rng.integers(0, 50)) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Plain texts, copies, an edited copy, a shared passage, odd white space, and null, empty and one-word texts."""
    shared = prose(99, 30)
    texts = [prose(i, 60 + i) for i in range(12)]
    texts += [texts[3], texts[4] + " end", f"{prose(50, 9)} {shared}", f"{shared} {prose(51, 9)}", None, "", "word", "é" * 300,
              "a  b \n c\t\td <|endoftext|> x ", "ab" * 400]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def test_repeated_text_equals_brute_force(documents):
    seen, expected = set(), {}
    for row in documents.orderBy("doc_id").collect():
        text = (row.text or "").encode()
        drop = np.zeros(len(text), bool)
        for i in range(len(text) - 99):
            if text[i:i + 100] in seen:
                drop[i:i + 100] = True
            seen.add(text[i:i + 100])
        expected[row.doc_id] = bytes(np.frombuffer(text, np.uint8)[~drop])
    got = {r.doc_id: bytes(r.kept) for r in repeated_text.without_repeats(documents).collect()}
    assert got == expected


def test_near_duplicate_groups_equal_all_pairs(documents):
    rows = simhash.near_duplicates(documents).toPandas()
    prints = rows["print"].to_numpy().view(np.uint64)
    i, j = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4)
    ids = rows["doc_id"].to_numpy()
    nodes, low = local_components(ids[i], ids[j])
    assert dict(zip(rows.doc_id, rows.component_id, strict=True)) == dict(zip(nodes, low, strict=True))


@pytest.mark.parametrize("dense", [4, 2048])
def test_large_groups_of_close_fingerprints_stay_connected(monkeypatch, dense):
    monkeypatch.setattr(simhash, "DENSE_GROUP", dense)
    chain = np.array([(1 << i) - 1 for i in range(0, 60, 4)] + [0xFFFF << 48], np.uint64)
    nodes, low = local_components(*simhash._close_pairs(chain, 4))
    assert set(low[nodes < 15]) == {0}
    assert 15 not in nodes or low[list(nodes).index(15)] == 15


def test_token_ids_equal_the_tokenizer_and_packing_is_gapless(documents):
    definition = read_tokenizer()
    texts = [r.text or "" for r in documents.collect()]
    tokenizer = Tokenizer.from_str(definition)
    for text, ids in zip(texts, TextEncoder(definition).encode(texts), strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    packed = packing.pack_pieces(packing.token_pieces(documents, definition, 64), 64).toPandas().sort_values(["sequence_id", "offset"])
    assert (packed.groupby("sequence_id").length.cumsum() - packed.length == packed.offset).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 64
    joined = packed.sort_values(["doc_id", "piece"]).groupby("doc_id").ids.sum()
    for row in documents.collect():
        assert np.frombuffer(joined[row.doc_id], "<u4").tolist() == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]


def test_fullest_combination_equals_exhaustive_search():
    assert sum(packing.fullest_combination({5: 2, 7: 1, 3: 1}, 16)) == 15
    assert packing.fullest_combination({9: 3}, 8) == []


def test_slots_are_a_permutation():
    assert sorted(token_shards.permute(np.arange(1000), 1000, 3).tolist()) == list(range(1000))


@pytest.mark.parametrize("shards", [1, 3])
def test_token_shards_hold_every_document_in_one_order(spark, documents, scratch, shards):
    """Rows without an id and repeated rows are made up for the test."""
    docs = documents.select("doc_id", "text").union(spark.createDataFrame([(None, "no id"), (None, None), (3, "again"), (3, "again")], "doc_id long, text string"))
    definition, read, listed = read_tokenizer(), [], []
    for n in (1, 8):
        folder = os.path.join(scratch, f"shards-{uuid.uuid4().hex}")
        places = token_shards.write_shards(docs.repartition(n), definition, folder, shards, length=32).orderBy("slot").collect()
        read.append(token_shards.read_slots(folder, length=32))
        listed.append(places)
        assert [r.slot for r in places] == list(range(len(read[-1])))
        for r in places[::7]:
            (row,) = token_shards.read_slots(folder, r.slot, 1, length=32)
            assert zlib.crc32(row.tobytes()) == r.ids_crc32
    assert (read[0] == read[1]).all() and listed[0] == listed[1]
    tokenizer, expected = Tokenizer.from_str(definition), Counter()
    for r in docs.collect():
        expected.update([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2])
    assert Counter(int(i) for row, r in zip(read[0], listed[0], strict=True) for i in row[:r.n_tokens]) == expected
    assert {d for r in listed[0] for d in r.doc_ids} == {r.doc_id for r in docs.collect()}


def test_parts_are_joined_to_full_sequences():
    parts = [np.array(x, "<u2").tobytes() for x in ([1, 1, 1, 1], [3, 2], [4, 2], [5, 5, 2], [6, 6, 6, 6])]
    rows, used, docs = token_shards.join_parts([10, 11, 12, None, 10], parts, 4, 2, "<u2")
    assert rows.tolist() == [[1, 1, 1, 1], [6, 6, 6, 6], [3, 2, 4, 2], [5, 5, 2, 2]]
    assert used == [4, 4, 4, 3] and docs == [[10], [10], [11, 12], [None]]


def test_no_documents_give_no_slots(spark, documents, scratch):
    folder = os.path.join(scratch, f"shards-{uuid.uuid4().hex}")
    assert token_shards.write_shards(documents.where("doc_id < 0"), read_tokenizer(), folder, 2, length=32).count() == 0
    assert token_shards.read_slots(folder, length=32).shape == (0, 32)


def test_edited_benchmark_items_are_found(spark):
    item = prose(7, 20).split()
    edited = [*item[:6], "new", *item[7:13], *item[14:]]
    docs = spark.createDataFrame([(1, prose(1, 50) + " " + " ".join(edited).upper() + "."), (2, prose(2, 80)), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "the")], "item_id long, text string")
    found = decontamination.contaminated_documents(docs, items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 5)]
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, items).orderBy("doc_id").collect()] == [2, 3]


@pytest.mark.parametrize("every", [3, 4, 5, 6])
def test_benchmark_copies_with_regular_edits_are_found(spark, every):
    """Copies made up for the test: every few words one is replaced, or one is added."""
    item = prose(7, 36).split()
    replaced = ["new" if i % every == every - 1 else w for i, w in enumerate(item)]
    added = [x for i, w in enumerate(item) for x in ([w, "new"] if i % every == every - 1 else [w])]
    docs = spark.createDataFrame([(i, f"{prose(1, 50)} {' '.join(copy)} {prose(2, 50)}") for i, copy in enumerate((replaced, added))]
                                 + [(2, prose(3, 150))], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in decontamination.contaminated_documents(docs, items).collect()} == {0, 1}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()] == [2]


def test_benchmark_search_equals_aligning_everything():
    """Random edits made up for the test."""
    rng = np.random.default_rng(3)
    items = [(i, prose(i, 8 + 2 * i).encode()) for i in range(15)]
    index = decontamination.BenchmarkIndex(items)
    texts = []
    for i in range(300):
        copy = [w for w in items[i % 15][1].decode().split() for w in
                ([w], ["new"], [w, "more"], [])[rng.choice(4, p=[0.6, 0.2, 0.1, 0.1])]]
        texts.append(f"{prose(100 + i, 30)} {' '.join(copy)} {prose(500 + i, 30)}".encode())
    frequency = np.zeros(len(index.keys), np.int64)
    for text in texts:
        frequency[np.unique(index.look_up(text)[2])] += 1
    index.choose_seeds(frequency, 0.5)
    for text in texts:
        words = index.look_up(text)[0]
        every = {i: decontamination.alignment(own, words)[0] / (2 * len(own)) for i, own in enumerate(index.items)}
        assert {i: share for i, share, _ in decontamination.find_items(index, text, 0.5)} == {i: s for i, s in every.items() if s >= 0.5}


def test_short_and_unspaced_benchmark_items_are_found(spark):
    """Questions made up for the test; the copy in the second document has one character changed."""
    texts = ["So: who wrote Hamlet? He did.", "他说中国的首都是哪一座大城市呢然后走了", "who then wrote hamlet", "hamlet who wrote", ""]
    texts += ["yes we walked by the river", "Yes.", *(f"{prose(i, 100)} yes it was in the end" for i in range(10))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "中国的首都是哪一个大城市呢"), (3, "who wrote macbeth"), (4, ""),
                                   (5, "Yes"), (6, "in the end"), (7, "unseen")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(docs, items).collect()} == {(0, 1), (1, 2)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == set(range(2, len(texts)))


def test_benchmark_in_several_blocks_and_documents_without_id(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_TOGETHER", 1)
    first, second = prose(7, 20), prose(8, 20)
    docs = spark.createDataFrame([(None, f"É {first}", 1), (None, prose(1, 50), 2), (3, second.upper(), 3), (3, "", 4), (5, None, 5)],
                                 "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, first), (2, second), (3, None)], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.item_id for r in kept.collect()) == [2, 4, 5]
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 5


@pytest.mark.parametrize("cell_rows", [100, 10_000])
def test_neighbours_equal_brute_force(spark, cell_rows):
    """Vectors made up for the test: clusters, many copies of one vector, and some that cannot be compared."""
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.standard_normal((20, 8)) * 3, 30, axis=0) + rng.standard_normal((600, 8))
    vectors[200:300] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8), (960, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 5, cell_rows).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    assert set(got.query_id) == set(range(0, 600, 20))
    for q, found in got.groupby("query_id"):
        products = (vectors * vectors[q]).sum(axis=1)
        assert found["rank"].tolist() == [1, 2, 3, 4, 5] and q not in set(found.vec_id)
        assert found.score.tolist() == pytest.approx(products[found.vec_id].tolist(), rel=1e-12)
        assert list(zip(-found.score, found.vec_id, strict=True)) == sorted(zip(-found.score, found.vec_id, strict=True))
        best = [i for i in np.lexsort((np.arange(600), -products)) if i != q][:5]
        hits += len(set(best) & set(found.vec_id))
    assert hits >= 0.95 * 30 * 5


def test_few_or_no_vectors_have_few_or_no_neighbours(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.nearest_neighbours(table, table.where("vec_id = 1"), 5).collect()] == [(1, 1, 2, 2.0)]
    assert neighbours.nearest_neighbours(table.where("vec_id = 3"), table, 5).count() == 0


def test_every_place_has_one_cell():
    places = np.random.default_rng(2).standard_normal((1000, 3))
    places[:300] = places[0]
    cells = neighbours.cell_of(neighbours.split_cells(places, 7), places)
    assert set(cells) == set(range(cells.max() + 1)) and 5 <= len(set(cells)) <= 7
    assert len(set(cells[:300])) == 1


def test_main_text_of_unseen_layouts(spark):
    tagger = train_tagger(300, 100)
    page, _ = labelled_page(90_001)
    shown = '<body><nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>First\n text.<p>Second one.</article><footer>&copy; x</footer>'
    rows = spark.createDataFrame([(1, "u", shown), (2, "u", None), (3, "u", ""), (4, "u", page)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text(rows, tagger).collect()}
    assert (got[1], got[2], got[3]) == ("A & B\nFirst text.\nSecond one.", "", "")


def test_quality_on_held_out_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = quality.document_quality_table(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").toPandas()
    assert (rows.predicted == rows.quality).mean() >= 0.95


def test_held_out_toxic_texts_are_found_and_clean_ones_left_alone(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    rows = toxicity.document_toxicity_table(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").toPandas()
    assert rows.predicted[rows.toxic == 1].mean() >= 0.9
    assert rows.predicted[rows.toxic == 0].mean() <= 0.01


def test_toxicity_without_documents_or_labels(spark, documents):
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, toxic int")
    assert toxicity.toxicity_scores(documents.where("doc_id < 0"), labels).count() == 0
    assert {r.score for r in toxicity.toxicity_scores(documents, labels).collect()} == {0.0}


def test_disguised_insults_match_and_harmless_phrases_do_not(spark):
    docs = spark.createDataFrame([(1, "You 1D10T!"), (2, "the trash can"), (3, "ѕtuрid"), (4, None), (5, "clowns")], "doc_id long, text string")
    assert {r.doc_id: r.terms for r in toxicity.lexicon_matches(docs).collect()} == {1: ["idiot"], 2: [], 3: ["stupid"], 4: [], 5: []}


def test_language_model_counts(documents):
    rows = lm_scoring.score_documents(documents, documents.doc_id % 2 == 0, read_tokenizer()).toPandas().set_index("doc_id")
    texts = {r.doc_id: (r.text or "").split() for r in documents.collect()}
    known = {w.lower() for d, t in texts.items() if d % 2 == 0 for w in t}
    assert {d: len(t) + 1 for d, t in texts.items()} == rows.n_tokens.to_dict()
    assert {d: sum(w.lower() in known for w in t) + 1 for d, t in texts.items()} == rows.n_known.to_dict()
    assert (rows.score < 0).all() and json.dumps(rows.score.tolist())
    counts = Counter(w.lower() for d, t in texts.items() if d % 2 == 0 for w in [*t, "\n"])  # a line feed stands for the end
    base = {d: sum(np.log10((counts[w.lower()] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))) for w in [*t, "\n"]) for d, t in texts.items()}
    assert rows.base_score.to_dict() == pytest.approx(base)
    assert set(rows.train_tokens) == {counts.total()}


def test_language_model_does_not_depend_on_partitions_and_beats_word_counts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    one, many = (lm_scoring.score_documents(docs.repartition(n), F.col("doc_id") % 4 > 0, read_tokenizer()).toPandas().set_index("doc_id").sort_index()
                 for n in (1, 8))
    assert one.score.to_numpy() == pytest.approx(many.score.to_numpy(), rel=1e-3)
    held_out = one[one.index % 4 == 0]
    assert held_out.score.sum() > held_out.base_score.sum()


def test_attention_model_learns_from_every_subword_of_a_large_corpus(spark):
    docs = spark.range(600).selectExpr("id AS doc_id", "repeat(concat('word ', id, ' of a text '), 1500) AS text")
    encoder = lm_scoring.WordEncoder(read_tokenizer())
    blocks = lm_scoring.read_texts(docs.withColumn("text", F.encode("text", "utf-8")), read_tokenizer(), 4).where("kind = 2").toArrow()
    ids = unpack(blocks.column("block"), lm_scoring._segment(encoder.end + 1))["ids"][:, BEFORE:]
    texts = [r.text.encode() for r in docs.collect()]
    assert (ids <= encoder.end).sum() == len(encoder.encode(*lm_scoring._words(texts))[0])


def test_language_model_learns_from_the_end_of_long_texts(spark):
    """Texts made up for the test: the words of one kind stand only after the first 20,000 characters."""
    late = "zebra quartz violin"
    docs = spark.createDataFrame([(i, f"{prose(i, 3_000)} {f'{late} ' * 300}") for i in range(4)]
                                 + [(10, f"{late} " * 20), (11, "violin zebra quartz " * 20)], "doc_id long, text string")
    rows = lm_scoring.score_documents(docs, docs.doc_id < 10, read_tokenizer()).toPandas().set_index("doc_id")
    assert rows.score[10] / rows.n_tokens[10] > -0.7


def test_empty_tables_give_empty_results(documents):
    none = documents.where("doc_id < 0")
    assert simhash.near_duplicates(none).count() == 0
    assert repeated_text.without_repeats(none).count() == 0
    assert packing.pack_documents(none, read_tokenizer()).count() == 0
    assert lm_scoring.score_documents(none, none.doc_id > 0, read_tokenizer()).count() == 0
