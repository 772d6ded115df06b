"""Run one job from the command line (works under spark-submit or plain python).

    python -m shelfwise JOB --root TABLES [--output PATH] [--format parquet] [--param k=v ...]

The job's result is written to ``--output`` (replaced if it exists) or, without it, only its
row count is printed. Parameters are passed as keyword arguments; integers and floats are
converted. ``python -m shelfwise --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shelfwise.plans import (catalog, encoding, feeds, intake, logs, ratings, recommendations, refresh, search,
                             similarity, visits)
from shelfwise.streaming import logs as log_streams
from shelfwise.streaming import reviews as review_streams

JOBS = {
    # Ratings and catalog
    "item_rating_stats": ratings.item_rating_stats, "user_rating_stats": ratings.user_rating_stats,
    "orphan_reviews": ratings.orphan_reviews, "approx_item_reviewers": ratings.approx_item_reviewers,
    "dedupe_reviews": ratings.dedupe_reviews, "rating_histogram": ratings.rating_histogram,
    "review_helpfulness": ratings.review_helpfulness,
    "refresh_titles": catalog.refresh_titles, "publish_best_items": catalog.publish_best_items,
    "latest_best_items": catalog.latest_best_items, "item_cards": catalog.item_cards,
    "lookup_items": catalog.lookup_items, "review_pages": catalog.review_pages,
    "latest_review": catalog.latest_review, "neighbors_of_items": catalog.neighbors_of_items,
    "latest_recommendations": catalog.latest_recommendations, "best_snapshot_drift": catalog.best_snapshot_drift,
    # Similarity and recommendations
    "corated_pairs": similarity.corated_pairs, "cosine_similarity": similarity.cosine_similarity,
    "adjusted_cosine_similarity": similarity.adjusted_cosine_similarity,
    "pearson_similarity": similarity.pearson_similarity, "build_similarity_table": similarity.build_similarity_table,
    "als_train": recommendations.als_train, "publish_als_recommendations": recommendations.publish_als_recommendations,
    "recommend_from_saved_model": recommendations.recommend_from_saved_model,
    "evaluate_recommenders": recommendations.evaluate_recommenders, "tune_factor_model": recommendations.tune_factor_model,
    # Encoding
    "encode_items": encoding.encode_items, "encode_users": encoding.encode_users, "encode_ids": encoding.encode_ids,
    "extend_user_dictionary": encoding.extend_user_dictionary,
    "extend_item_dictionary": encoding.extend_item_dictionary,
    # Feeds
    "user_activity": feeds.user_activity, "recommended_items": feeds.recommended_items,
    "similar_to_last_review": feeds.similar_to_last_review, "home_feed": feeds.home_feed,
    "recommendation_coverage": feeds.recommendation_coverage,
    # Visits
    "search_click_through": visits.search_click_through, "section_click_through": visits.section_click_through,
    "browsing_recommendations": visits.browsing_recommendations,
    # Search
    "clean_queries": search.clean_queries, "text_postings": search.text_postings,
    "suggest_titles": search.suggest_titles, "search_items": search.search_items,
    "rank_by_edit_distance": search.rank_by_edit_distance, "zero_result_queries": search.zero_result_queries,
    "popular_queries": search.popular_queries,
    # Intake and logs
    "load_review_dump": intake.load_review_dump, "import_review_dumps": intake.import_review_dumps, "validate_reviews": intake.validate_reviews,
    "validate_users": intake.validate_users, "reject_duplicate_reviews": intake.reject_duplicate_reviews,
    "enrich_new_reviews": intake.enrich_new_reviews, "register_users": intake.register_users,
    "request_log_records": logs.request_log_records, "request_log_lines": logs.request_log_lines,
    "error_rate_by_route": logs.error_rate_by_route, "request_latency_quantiles": logs.request_latency_quantiles,
    "item_page_views": logs.item_page_views, "approx_distinct_visitors": logs.approx_distinct_visitors,
    "parse_request_log_messages": logs.parse_request_log_messages,
    # Streams (drain what is available, then stop) and the daily refresh
    "review_intake_stream": review_streams.review_intake_stream,
    "live_item_stats_stream": review_streams.live_item_stats_stream,
    "trending_items_stream": review_streams.trending_items_stream,
    "publish_log_stream": log_streams.publish_log_stream, "request_log_stream": log_streams.request_log_stream,
    "request_rate_windows": log_streams.request_rate_windows,
    "nightly_refresh": refresh.nightly_refresh, "daily_home_pages": refresh.daily_home_pages,
    "intake_to_feed": refresh.intake_to_feed,
}


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shelfwise", description="Run one shelfwise job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--root", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="where to write the result (replaced)")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--param", action="append", default=[], help="keyword argument as key=value")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.root:
        parser.error("a known job and --root are required")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"shelfwise-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
