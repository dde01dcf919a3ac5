"""Retrying tasks that fail after producing their output must not change any result."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path
from unittest import mock

from pyspark import TaskContext

from skyledger.llm import plans
from skyledger.session import build_session, run_concurrently
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows

PLANS = (
    plans.packed_pieces,
    plans.personal_data_spans,
    plans.byte_bpe_round_trip,
    plans.near_duplicates,
    plans.token_file_contents,
)


def results_without_and_with_losses(folder):
    """Return the results of all plans, first without and then with injected task failures.

    Must run in a separate process because the task attempt limit is fixed at session startup.
    """
    spark_conf = {
        "spark.checkpoint.dir": f"{folder}/shared",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": f"{folder}/catalog",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("local[4,2]", spark_conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        # The email address is synthetic.
        docs_df = make_documents_df(
            spark,
            [*make_edge_case_rows(), (99, "write to ann@example.org")],
            n_partitions=2,
        )
        docs_df.write.parquet(f"{folder}/documents.parquet")
        original_map_in_arrow = type(docs_df).mapInArrow

        def map_in_arrow_with_failures(df, func, schema):
            def fail_first_attempt(batches):
                yield from func(batches)
                if TaskContext.get().attemptNumber() == 0:
                    raise RuntimeError("Lost just before finishing")

            return original_map_in_arrow(df, fail_first_attempt, schema)

        jobs = [
            lambda plan=plan: collect_sorted_rows(plan(spark, folder)) for plan in PLANS
        ]
        baseline_results = run_concurrently(spark, *jobs)
        with mock.patch.object(type(docs_df), "mapInArrow", map_in_arrow_with_failures):
            return baseline_results, run_concurrently(spark, *jobs)


def test_task_retries_do_not_drop_or_duplicate_rows(tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        expected, actual = pool.submit(
            results_without_and_with_losses, str(tmp_path)
        ).result()
    assert all(expected) and actual == expected

    dataset_dirs = {file.parent for file in Path(tmp_path).rglob("*.arrows")}
    n_baseline_files, n_files_with_orphans = sorted(
        len(list(folder.glob("*.arrows"))) for folder in dataset_dirs
    )
    assert n_files_with_orphans == 2 * n_baseline_files
