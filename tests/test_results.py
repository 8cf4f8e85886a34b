"""Compare each job that has an exact result with its reference SQL or, if it has none, a brute-force implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marquee.jobs import JOBS
from marquee.plans.collection import sql as collection
from marquee.plans.dashboard import sql as dashboard
from marquee.plans.hits import sql as hits
from marquee.plans.people import sql as people
from marquee.plans.signals import sql as signals
from marquee.plans.titles import sql as titles
from marquee.streaming import sql as streaming
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows, run_sql

REFERENCE_SQL = {
    name: statement
    for module in (titles, collection, people, signals, hits, dashboard, streaming)
    for name in JOBS
    if (statement := getattr(module, f"{name.upper()}_SQL", None))
}
BRUTE_FORCE_JOBS = [name for name in JOBS if hasattr(brute_force, name)]

# Jobs that compute approximations, fit a model or read other input. They are tested in sibling packages.
JOBS_TESTED_ELSEWHERE = """
    load_title_dump approx_editor_counts approx_budget_quartiles staged_enrichment review_pca_features
    review_text_encoding revenue_ridge_model revenue_model_metrics hit_decision_tree hit_random_forest hit_boosted_trees
    feature_importances model_confusion model_curves unlabelled_movie_scores what_if_scores hit_model_training
    forward_selection boosting_search hyperparameter_heatmap validation_curve learning_curve review_word_hashes
    import_review_lists score_planned_films
""".split()

parametrize_datasets = pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Yield a future of result rows per selected (job, dataset) pair, run concurrently to keep the cores busy."""

    def run_job(name: str, dataset: str) -> list[dict]:
        return collect_rows(JOBS[name](spark, datasets[dataset]))

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "results" in test.fixturenames
    ]
    test_cases = [test.callspec.params for test in tests]
    pool = ThreadPoolExecutor(8)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_job, **case)
        for case in test_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_job_has_test_coverage():
    assert sorted(JOBS) == sorted(
        [*REFERENCE_SQL, *BRUTE_FORCE_JOBS, *JOBS_TESTED_ELSEWHERE]
    )


@parametrize_datasets
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(results, datasets, name, dataset):
    assert_same_rows(
        results[name, dataset].result(), run_sql(REFERENCE_SQL[name], datasets[dataset])
    )


@parametrize_datasets
@pytest.mark.parametrize("name", BRUTE_FORCE_JOBS)
def test_job_matches_brute_force(results, datasets, name, dataset):
    assert_same_rows(
        results[name, dataset].result(), getattr(brute_force, name)(datasets[dataset])
    )
