import pytest

import corpus_pipeline as p

SCHEMA = "doc_id long, text string, lang string, found_row int"
GOOD = "Plain words number {} in a row, and then some more of them to read on a quiet day."
BAD = "BUY!! {} NOW!! ### CLICK!! HERE!! $$$ WIN!!"
ITEM = " ".join(f"item{i}" for i in range(30))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", 0) for i, t in rows], SCHEMA)


def left(found):
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, int(i < 60)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_a_good_text_does_not_save_a_bad_one_with_its_id(spark, tables):
    rows = [(i, (GOOD if i < 60 else BAD).format(i)) for i in range(120)]
    odd = [(500, GOOD.format("x")), (500, BAD.format("x")), (None, GOOD.format("y")), (None, BAD.format("y"))]
    found = left(p.keep_good(spark, table(spark, rows + odd), tables))
    assert found == sorted(rows[:60] + [odd[0], odd[2]], key=str)


def test_one_copy_stays_whatever_the_ids(spark, tables):
    docs = table(spark, [(1, "a b"), (1, "a b"), (2, "ab"), (3, "other"), (3, "a  b"), (None, "new"), (None, None), (4, "")])
    found = left(p.drop_copies(spark, docs, tables))
    assert sorted((t or "").replace(" ", "") for _, t in found) == ["", "ab", "new", "other"]


def test_one_near_copy_stays_whatever_the_ids(spark, tables):
    words = [f"w{i}" for i in range(100)]
    near = [" ".join(words), " ".join(words + ["end"]), " ".join(["start"] + words)]
    found = left(p.drop_near_copies(spark, table(spark, [(1, near[0]), (None, near[1]), (2, near[2]), (1, "apart"), (2, None)]), tables))
    assert len(found) == 3 and {(1, "apart"), (2, None)} < set(found)


def test_items_are_found_in_documents_without_an_id(spark, tables):
    docs = table(spark, [(1, f"so {ITEM} on"), (1, "clean"), (None, f"and {ITEM}"), (None, "clean"), (2, None)])
    assert left(p.drop_leaks(spark, docs, tables)) == [(1, "clean"), (2, None), (None, "clean")]


def test_all_stages_in_a_row(spark, tables):
    rows = [(i, (GOOD if i < 60 else BAD).format(f"{i} " + " ".join(f"own{i}x{j}" for j in range(60)))) for i in range(120)]
    rows += [(200, rows[0][1]), (201, rows[1][1] + " end"), (202, GOOD.format(ITEM))]
    table(spark, rows).write.parquet(f"{tables}/documents.parquet")
    assert {r.doc_id for r in p.run(spark, tables).collect()} - {0, 1, 200, 201} == set(range(2, 60))


def test_empty_tables(spark, tables):
    docs = table(spark, [(1, "")]).where("false")
    for _, stage in p.STAGES:
        assert stage(spark, docs, tables).count() == 0
