"""Load of dropped files, made up for the test."""

from rillflow.plans.file_drop import load_file_drop

FILES = {
    "json/file_number=1/a.json": '{"users": [\n {"id": 1, "name": "Ann"},\n {"id": "2", "name": "text id"}]}\n',
    "json/file_number=2/a.json": '{"users": [{"id": 1, "name": "Bea"}]} more',
    "json/file_number=10/a.json": '{"users": [{"id": 1, "name": "Cleo"}, {"id": 1, "name": "Dora"}]}',
    "tsv/file_number=9/a.tsv": "k\told\nm\t1\t2\n\tno key\n\n",
    "tsv/file_number=10/a.tsv": "k\tnew\nk\tnewest\nbare\n",
}


def test_last_record_of_each_key_is_kept_and_a_rerun_changes_nothing(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text)
    for attempt in ("first", "again"):
        paths = [str(tmp_path / part) for part in ("json", "tsv", "tables", attempt)]
        report = load_file_drop(spark, *paths)
        assert sorted(tuple(r) for r in report.collect()) == [
            ("json", 1, True, 2, 1, 0),
            ("json", 2, False, 0, 0, 0),
            ("json", 10, True, 2, 0, 1),
            ("tsv", 9, True, 4, 2, 1),
            ("tsv", 10, True, 3, 0, 2),
        ]
    newest = max((tmp_path / "tables" / "key_values").iterdir())
    rows = {(r.key, r.value) for r in spark.read.parquet(str(next(newest.glob("attempt=*")))).collect()}
    assert rows == {("k", "newest"), ("m", "1\t2"), ("bare", None)}
