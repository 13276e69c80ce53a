"""Session helpers: the shared work folder and stable names for inputs."""

from helixline.session import checkpoint_root, input_tag, work_path


def test_work_folder_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert work_path(spark, "a", "b") == f"{root}/helixline/a/b"


def test_input_tags_are_stable_and_distinct():
    assert input_tag("/data/x/reports.parquet") == input_tag("/data/x/reports.parquet")
    assert input_tag("/data/x/reports.parquet") != input_tag("/data/y/reports.parquet")
    assert input_tag("s3a://bucket/t", "2024") != input_tag("s3a://bucket/t", "2025")
    assert len(input_tag("anything")) == 12
