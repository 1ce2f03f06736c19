"""Command-line interface with one subcommand per job and arguments derived from the job's signature."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace

from cotaste.jobs import (
    factor_model,
    graph,
    hybrid,
    itemsets,
    prediction,
    ratings,
    reviews,
    similarity,
    streams,
    suggestions,
)
from cotaste.jobs.result import JobResult, StreamJob
from cotaste.queries.catalogue import run_query
from cotaste.session import create_session_builder
from cotaste.streaming.feeds import DEFAULT_INTERVAL, StreamSource

JOBS = {
    "product-rating-report": reviews.product_rating_report,
    "brand-rating-report": reviews.brand_rating_report,
    "load-reviews": reviews.load_reviews,
    "load-branded-products": reviews.load_branded_products,
    "reviews-to-rating-files": reviews.reviews_to_rating_files,
    "validate-rating-files": ratings.validate_rating_files,
    "load-rating-files": ratings.load_rating_files,
    "load-basket-files": ratings.load_basket_files,
    "upsert-ratings": ratings.upsert_ratings,
    "holdout-split": ratings.holdout_split,
    "frequent-itemsets": itemsets.frequent_itemsets,
    "similar-items-jaccard": similarity.similar_items_jaccard,
    "similar-items-cosine": similarity.similar_items_cosine,
    "score-item-pairs": similarity.score_item_pairs,
    "exact-similar-items": similarity.exact_similar_items,
    "user-based-cf": prediction.user_based_cf,
    "item-based-cf": prediction.item_based_cf,
    "similar-items-to-item-cf": prediction.similar_items_to_item_cf,
    "model-based-cf": factor_model.model_based_cf,
    "hybrid-cf": hybrid.hybrid_cf,
    "train-model": factor_model.train_model,
    "train-final-model": factor_model.train_final_model,
    "update-model": factor_model.update_model,
    "score-with-model": factor_model.score_with_model,
    "search-model-settings": factor_model.search_model_settings,
    "recommend-with-model": factor_model.recommend_with_model,
    "recommend-from-items": suggestions.recommend_from_items,
    "recommend-from-baskets": suggestions.recommend_from_baskets,
    "compare-recommenders": suggestions.compare_recommenders,
    "top-similar-items": suggestions.top_similar_items,
    "bought-together-rules": suggestions.bought_together_rules,
    "corating-graph": graph.corating_graph,
    "edge-betweenness": graph.edge_betweenness,
    "detect-communities": graph.detect_communities,
    "stream-keyword-posts": streams.keyword_posts,
    "stream-hashtag-log": streams.hashtag_log,
    "stream-hashtag-counts": streams.hashtag_counts,
    "export-hashtag-counts": streams.export_hashtag_counts,
    "stream-top-hashtags": streams.top_hashtags,
    "stream-event-time-hashtags": streams.event_time_hashtags,
    "stream-post-length": streams.post_length,
    "stream-visitor-ids": streams.visitor_ids,
    "stream-visitor-estimate": streams.visitor_estimate,
    "stream-distinct-visitors": streams.distinct_visitors,
    "stream-running-visitors": streams.running_visitors,
    "stream-brand-ratings": streams.brand_ratings,
    "stream-item-means": streams.item_means,
    "run-query": run_query,
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _add_feed_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "source", help="folder to watch, or - for a source that has no path"
    )
    parser.add_argument(
        "--format", default=StreamSource.format, help="default: %(default)s"
    )
    parser.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    parser.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="default: %(default)s"
    )
    parser.add_argument(
        "--once", action="store_true", help="take what is there and stop"
    )


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if default is False:
        parser.add_argument(_to_cli_flag(name), action="store_true")
    elif is_dataclass(default):
        for field in fields(default):
            _add_option(parser, field.name, getattr(default, field.name))
    elif isinstance(default, tuple):
        arg_type = type(default[0]) if default else str
        parser.add_argument(
            _to_cli_flag(name),
            type=arg_type,
            nargs="+",
            default=default,
            help="default: %(default)s",
        )
    else:
        arg_type = str if default is None else type(default)
        parser.add_argument(
            _to_cli_flag(name),
            type=arg_type,
            default=default,
            help="default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="cotaste")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            if parameter.annotation is StreamSource:
                _add_feed_arguments(subparser)
            elif parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=parameter.annotation)
            else:
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def _get_argument_value(
    parameter: inspect.Parameter, args: argparse.Namespace
) -> object:
    if parameter.annotation is StreamSource:
        path = None if args.source == "-" else args.source
        return StreamSource(
            path, args.format, dict(args.option), None if args.once else args.interval
        )
    if is_dataclass(parameter.default):
        field_values = {
            field.name: getattr(args, field.name) for field in fields(parameter.default)
        }
        return replace(parameter.default, **field_values)
    return getattr(args, parameter.name)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, show its first rows, and print its report (if any) as a single line of JSON."""
    parser = build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        job_args = [
            _get_argument_value(parameter, args)
            for parameter in _get_job_parameters(job)
        ]
        result = job(
            create_session_builder(f"cotaste {args.job}").getOrCreate(), *job_args
        )
    except (ValueError, FileExistsError) as exc:
        parser.exit(1, f"cotaste {args.job}: {exc}\n")
    if isinstance(result, StreamJob):
        result = JobResult(result.finish())
    result.rows.show()
    if result.report:
        print(json.dumps(result.report))
