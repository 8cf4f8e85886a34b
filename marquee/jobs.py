"""Registry of all jobs, indexed by domain and by name."""

from marquee.plans.collection.box_office import (
    box_office_collect,
    box_office_financials,
)
from marquee.plans.collection.budget_list import (
    budget_csv_load,
    budget_listing_ingest,
    budget_listing_upsert,
)
from marquee.plans.collection.details import movie_details_backfill
from marquee.plans.collection.financials import (
    budget_coverage_report,
    financials_backfill,
)
from marquee.plans.collection.knowledge_graph import (
    cast_members_collect,
    graph_facts_collect,
    graph_financials,
    preferred_release_dates,
)
from marquee.plans.collection.movie_api import (
    api_financials,
    api_release_dates,
    api_reviews_export,
    api_title_lookup,
)
from marquee.plans.collection.movie_pages import (
    movie_details_collect,
    movie_page_credits,
    movie_page_facts,
    movie_page_financials,
    movie_page_lookup,
)
from marquee.plans.collection.worklist import fetch_worklist
from marquee.plans.dashboard.insights import (
    approx_budget_quartiles,
    budgets_by_year,
    class_balance,
    correlation_matrix,
    genre_roi_summary,
    hit_rate_by_factor,
    numeric_outliers,
    pair_plot_sample,
    target_correlations,
)
from marquee.plans.dashboard.publish import dashboard_publish
from marquee.plans.dashboard.quality import (
    completeness_matrix,
    match_rate_report,
    missing_by_feature,
    missing_patterns,
)
from marquee.plans.hits.classifiers import (
    feature_importances,
    hit_boosted_trees,
    hit_decision_tree,
    hit_random_forest,
    model_confusion,
    model_curves,
)
from marquee.plans.hits.features import (
    category_encodings,
    hit_features,
    runtime_impute_cap,
)
from marquee.plans.hits.master import movie_master_table
from marquee.plans.hits.planned import score_planned_films
from marquee.plans.hits.rule import rule_scores, rule_threshold_curves
from marquee.plans.hits.scoring import unlabelled_movie_scores, what_if_scores
from marquee.plans.hits.training import hit_model_training
from marquee.plans.hits.tuning import (
    boosting_search,
    forward_selection,
    hyperparameter_heatmap,
    learning_curve,
    validation_curve,
)
from marquee.plans.people.credibility import (
    actor_credibility,
    director_credibility,
    movie_credibility,
    point_in_time_credibility,
    vote_weighted_ratings,
)
from marquee.plans.people.credits import catalog_history, credit_rows
from marquee.plans.people.missing_cast import missing_cast_backfill, missing_cast_report
from marquee.plans.people.prior_gross import crew_prior_gross
from marquee.plans.revenue.dataset import regression_dataset, train_test_export
from marquee.plans.revenue.features import name_tfidf, scaled_numeric_features
from marquee.plans.revenue.model import revenue_model_metrics, revenue_ridge_model
from marquee.plans.signals.buzz import prerelease_buzz
from marquee.plans.signals.encyclopedia import (
    approx_editor_counts,
    daily_edit_counts,
    page_edit_summary,
    page_view_series,
    page_view_summary,
    revision_merge,
    top_editors,
)
from marquee.plans.signals.enrichment import staged_enrichment
from marquee.plans.signals.interest import prerelease_interest
from marquee.plans.signals.page_reviews import (
    complete_page_reviews,
    prerelease_reviews_collect,
)
from marquee.plans.signals.review_lists import import_review_lists
from marquee.plans.signals.review_texts import (
    crawled_review_texts,
    prerelease_review_rows,
    prerelease_review_texts,
    review_text_encoding,
    review_word_hashes,
)
from marquee.plans.signals.review_vectors import review_pca_features, review_vector_sums
from marquee.plans.titles.catalog import (
    crew_directory,
    rating_label_dataset,
    us_movie_catalog,
)
from marquee.plans.titles.dump import load_title_dump
from marquee.plans.titles.matching import budget_title_match
from marquee.streaming.box_office import stream_box_office_append
from marquee.streaming.edits import stream_edit_activity
from marquee.streaming.interest import stream_prerelease_interest
from marquee.streaming.reviews import stream_review_vectors

JOBS_BY_DOMAIN = {
    "titles": (
        us_movie_catalog,
        rating_label_dataset,
        crew_directory,
        load_title_dump,
        budget_title_match,
    ),
    "collection": (
        box_office_financials,
        box_office_collect,
        budget_listing_ingest,
        budget_listing_upsert,
        budget_csv_load,
        financials_backfill,
        budget_coverage_report,
        graph_financials,
        graph_facts_collect,
        cast_members_collect,
        preferred_release_dates,
        api_release_dates,
        api_financials,
        api_title_lookup,
        api_reviews_export,
        movie_page_lookup,
        movie_page_facts,
        movie_page_credits,
        movie_page_financials,
        movie_details_collect,
        movie_details_backfill,
        fetch_worklist,
    ),
    "people": (
        actor_credibility,
        director_credibility,
        movie_credibility,
        vote_weighted_ratings,
        point_in_time_credibility,
        catalog_history,
        credit_rows,
        missing_cast_report,
        missing_cast_backfill,
        crew_prior_gross,
    ),
    "signals": (
        prerelease_buzz,
        page_view_series,
        page_view_summary,
        page_edit_summary,
        top_editors,
        daily_edit_counts,
        approx_editor_counts,
        revision_merge,
        staged_enrichment,
        prerelease_interest,
        prerelease_reviews_collect,
        complete_page_reviews,
        prerelease_review_texts,
        prerelease_review_rows,
        crawled_review_texts,
        import_review_lists,
        review_text_encoding,
        review_word_hashes,
        review_vector_sums,
        review_pca_features,
    ),
    "revenue": (
        regression_dataset,
        train_test_export,
        scaled_numeric_features,
        name_tfidf,
        revenue_ridge_model,
        revenue_model_metrics,
    ),
    "hits": (
        hit_decision_tree,
        hit_random_forest,
        hit_boosted_trees,
        feature_importances,
        model_confusion,
        model_curves,
        runtime_impute_cap,
        category_encodings,
        hit_features,
        movie_master_table,
        rule_scores,
        rule_threshold_curves,
        unlabelled_movie_scores,
        what_if_scores,
        score_planned_films,
        hit_model_training,
        forward_selection,
        boosting_search,
        hyperparameter_heatmap,
        validation_curve,
        learning_curve,
    ),
    "dashboard": (
        budgets_by_year,
        approx_budget_quartiles,
        genre_roi_summary,
        numeric_outliers,
        correlation_matrix,
        target_correlations,
        class_balance,
        pair_plot_sample,
        hit_rate_by_factor,
        dashboard_publish,
        missing_by_feature,
        completeness_matrix,
        missing_patterns,
        match_rate_report,
    ),
    "streaming": (
        stream_box_office_append,
        stream_edit_activity,
        stream_prerelease_interest,
        stream_review_vectors,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_DOMAIN.values() for job in jobs}
