import csv
import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from footfall.fraud import features, splits
from footfall.fraud.datasets import DatasetStore
from footfall.fraud.features import FeatureEncoding
from footfall.plans import claims
from footfall.session import session_setting, create_local_df
from footfall.sources.csv_exports import read_export, write_csv
from tests.support import brute_force
from tests.support.tables import collect_rows, collect_tuples


def test_csv_round_trip_preserves_special_characters(spark, output):
    texts = ["a,b", 'say "hi"', " padded ", "é\N{FIRE}", "\\", '\\"', "#"]
    texts += ["a\nb", "a\r\nb", "a\rb"]
    rows = [(i, None if i % 2 else 7, 0.1, text) for i, text in enumerate(texts)]
    df = create_local_df(spark, rows, "id bigint, whole int, part double, text string")
    write_csv(df.toDF(" CLAIM ID ", "Whole", "part", "Free  Text"), output)
    actual_df = read_export(spark, output)
    expected_dtypes = [
        ("claim_id", "int"),
        ("whole", "int"),
        ("part", "double"),
        ("free__text", "string"),
    ]
    assert actual_df.dtypes == expected_dtypes
    assert collect_tuples(actual_df) == rows


@pytest.mark.parametrize(
    "text, is_split", [('say "hi", twice', True), ("two\nlines", False)]
)
def test_export_is_splittable_unless_multiline(spark, output, text, is_split):
    write_csv(spark.range(0, 3000, 1, 1).withColumn("text", F.lit(text)), output)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "10000"):
        actual_df = read_export(spark, output, multi_line=not is_split)
        assert (actual_df.rdd.getNumPartitions() > 1) is is_split
        assert collect_tuples(actual_df) == [(i, text) for i in range(3000)]


def test_declared_schema_overrides_inferred_types(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b"Zip,Age,Day\r\n00731,40,2024-02-29\r\n")
    actual_df = read_export(spark, str(tmp_path / "export.csv"), "zip string")
    assert collect_tuples(actual_df) == [("00731", 40, "2024-02-29")]


@pytest.mark.parametrize("header", ["a b,A_B", "a,a", "a, A "])
def test_rejects_colliding_headers(spark, tmp_path, header):
    (tmp_path / "export.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(ValueError, match="collide"):
        read_export(spark, str(tmp_path / "export.csv"))


def test_rejects_files_with_mismatched_column_order(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_export(spark, str(tmp_path), "a int, b int").collect()


def test_rejects_high_cardinality_categorical_column(spark, monkeypatch):
    monkeypatch.setattr(features, "MAX_LEVELS", 5)
    with pytest.raises(ValueError, match="levels"):
        FeatureEncoding.learn(spark.range(6).select(F.col("id").cast("string")))


def test_rejects_feature_without_source_column(spark):
    with pytest.raises(ValueError, match="shoe_size"):
        FeatureEncoding.for_names(["shoe_size"], spark.range(1))


def test_exact_split_preserves_all_labelled_rows(spark, data_dir):
    labelled = brute_force.load_labelled_claims(data_dir)
    actual = collect_tuples(claims.claims_split(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(
        (row["claim_id"], row["holder_id"], row["fraud"]) for row in labelled
    )
    assert Counter(row[3] for row in actual) == brute_force.split_sizes(len(labelled))


@pytest.mark.parametrize(
    "rows, sizes",
    [(0, (0, 0, 0)), (1, (0, 0, 1)), (30, (24, 3, 3)), (1000, (810, 90, 100))],
)
def test_exact_split_sizes(spark, rows, sizes):
    actual = Counter(
        split
        for _, split in collect_tuples(splits.exact_split(spark.range(rows), ["id"]))
    )
    assert (actual["train"], actual["validation"], actual["test"]) == sizes


def test_exact_split_is_independent_of_partitioning_and_search_depth(
    spark, monkeypatch
):
    expected = collect_tuples(splits.exact_split(spark.range(40_000), ["id"]))
    monkeypatch.setattr(splits, "_SORTABLE", 1)
    assert (
        collect_tuples(splits.exact_split(spark.range(39_999, -1, -1, 3), ["id"]))
        == expected
    )


def test_stable_split_is_random_and_consistent_across_subsets(spark, sample_dir):
    split_df = claims.claims_stable_split(spark, sample_dir)
    rows = collect_tuples(split_df)
    for half in rows[: len(rows) // 2], rows[len(rows) // 2 :]:
        sizes = Counter(split for _, split in half)
        for split, fraction in ("train", 0.81), ("validation", 0.09), ("test", 0.1):
            stddev = math.sqrt(len(half) * fraction * (1 - fraction))
            assert abs(sizes[split] - len(half) * fraction) < 4 * stddev
    subset_df = create_local_df(
        spark, [row[:1] for row in rows[::7]], "claim_id bigint"
    )
    assert collect_tuples(splits.stable_split(subset_df, ["claim_id"])) == rows[::7]


def test_prepared_files_match_brute_force(spark, awkward_dir, output):
    datasets = DatasetStore.prepare(
        claims.load_joined_claims(spark, awkward_dir), output
    )
    labelled = brute_force.load_labelled_claims(awkward_dir)
    feature_names = datasets.encoding.names
    numeric_features = {*brute_force.NUMERICS, *brute_force.ORDINALS}
    assert set(feature_names) == numeric_features.union(
        *map(brute_force.indicators, labelled)
    )

    expected = Counter(
        (row["fraud"], *(brute_force.feature(row, name) for name in feature_names))
        for row in labelled
    )
    assert Counter(collect_tuples(datasets.read("full"))) == expected
    assert Counter(collect_tuples(datasets.read_splits().drop("split"))) == expected
    assert datasets.sizes() == brute_force.split_sizes(len(labelled))
    label_stats = next(
        row for row in collect_rows(datasets.profile()) if row["column_name"] == "fraud"
    )
    assert label_stats["total"] == sum(row["fraud"] for row in labelled)

    for path in Path(output, "train").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            assert next(csv.reader(file)) == ["fraud", *feature_names]
    unlabelled_count = read_export(spark, f"{output}/unlabelled").count()
    assert unlabelled_count == len(brute_force.joined_claims(awkward_dir)) - len(
        labelled
    )
