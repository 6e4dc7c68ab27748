"""CSV files in two encodings, with everything a quoted field may hold. All rows are made up."""

import csv

import pytest

from shillscope.plans import fraud, reviews
from shillscope.sources.csv_files import read_csv

HEADER = ["asin", "reviewText", "overall", "unixReviewTime"]
LATIN = [["007", 'she said "fine", then\nleft \\', " 4 ", "86400"], ["008", "café crème très bon\r\nvoilà", "", ""], ["009", "  padded words here  ", "5", "soon"]]
OTHER = [["010", "好 good product 👍 indeed", "1.0", "0"], ["", '""', "x", "1"]]


@pytest.fixture
def exports(tmp_path):
    folder = tmp_path / "two exports"
    folder.mkdir()
    for name, rows, encoding in (("a.csv", LATIN, "latin-1"), ("b.csv", OTHER, "utf-8"), ("c.csv", [], "utf-8")):
        with open(folder / name, "w", newline="", encoding=encoding) as file:
            csv.writer(file, lineterminator="\n").writerows([HEADER, *rows])
    return str(folder)


def test_fields_survive_in_both_encodings(spark, exports):
    got = read_csv(spark, exports)
    assert got.columns == HEADER
    want = [tuple(v or None for v in row) for row in LATIN + OTHER]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_exports_become_clean_reviews(spark, exports):
    got = {r["product_id"]: r for r in reviews.ingest_review_exports(spark, exports).collect()}
    assert set(got) == {"007", "008", "009", "010"}
    assert sorted(r["review_id"] for r in got.values()) == [f"r{i:07d}" for i in range(4)]
    assert (got["007"]["rating"], str(got["007"]["date"])) == (4.0, "1970-01-02 00:00:00")
    assert (got["009"]["rating"], str(got["009"]["date"])) == (5.0, "2020-01-01 00:00:00")


def test_missing_input_is_a_clear_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV files"):
        read_csv(spark, str(tmp_path / "nothing"))
    (tmp_path / "empty.csv").write_text("")
    with pytest.raises(FileNotFoundError, match="header"):
        read_csv(spark, str(tmp_path / "empty.csv"))


def test_an_upload_needs_only_transaction_ids(spark, sf001, tmp_path):
    (tmp_path / "upload.csv").write_text("V1,txn_id\n1.5,7\n,8\nbad,9\n1.5,7\n")
    got = {r["txn_id"]: r for r in fraud.score_uploaded_transactions(spark, str(tmp_path / "upload.csv"), sf001).collect()}
    assert set(got) == {7, 8, 9} and {r["Class"] for r in got.values()} == {None}
    (tmp_path / "none.csv").write_text("V1\n1.5\n")
    with pytest.raises(ValueError, match="txn_id"):
        fraud.score_uploaded_transactions(spark, str(tmp_path / "none.csv"), sf001)
