"""Run a named job from the command line and print its rows.

    python -m feedscope JOB DATA_DIR [--target NAME] [--out PATH]

Rows are streamed to standard output untruncated (or written as Parquet to
``--out``); nothing is collected whole on the driver. Jobs about one user
need ``--target``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import archive, feed, graph
from .session import session

MODULES = (archive, feed, graph)
TARGETED = {"follower_recommender", "friends_of_friends", "jaccard_similar_users",
            "personalized_follow_rank", "follow_distance"}


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedscope", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--target", help="screen name for jobs about one user")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--checkpoint-dir", help="shared checkpoint folder when the session has none")
    args = parser.parse_args(argv)

    fn = find_job(args.job)
    kwargs = {}
    if args.job in TARGETED:
        if not args.target:
            parser.error(f"{args.job} needs --target SCREEN_NAME")
        kwargs["screen_name"] = args.target

    spark = session(args.checkpoint_dir)
    df = fn(spark, args.data_dir, **kwargs)
    if args.job == "most_mentioned_urls":
        urls = archive.distinct_url_count(spark, args.data_dir).first()[0]
        print(f"distinct urls: {urls}")
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
        return 0
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
