"""Command line: run the dataset build or the training-data preparation as a Spark job.

    spark-submit --py-files pairmill.zip -m pairmill build --dump /data/dump --out /data/pairs
    python -m pairmill build --comments /data/comments --listing /data/shards --out /data/pairs \\
        --shards 3 --target 0 --min-score 5
    python -m pairmill prepare --pairs /data/pairs --system-prompt prompt.txt --out /data/examples

``build`` reads the files of a dump, or a comments table (with ``shard`` and ``row_idx``
columns) and its shard listing, writes the train and validation JSON lines below ``--out``
and prints the build counts as one JSON line. ``prepare`` reads the newest build below
``--pairs``, renders each pair with the system prompt (the file's bytes, unchanged),
tokenizes and caps it, places the training pairs into epochs and batches, and writes
Parquet to ``--out``: ``train`` and ``val``.
"""

from __future__ import annotations

import argparse
import json
import sys
from dataclasses import replace

from pyspark.sql import functions as F

from pairmill.plans import build, training
from pairmill.session import build_session
from pairmill.sources import pair_files, shards
from pairmill.sources.tables import read_table


def _build(args: argparse.Namespace) -> dict:
    spark = build_session(app_name="pairmill-build")
    if args.dump:
        comments, listing = shards.read_comment_files(spark, args.dump), shards.list_comment_files(spark, args.dump)
    elif args.tables:
        comments, listing = read_table(spark, args.tables, "comments"), read_table(spark, args.tables, "shards")
    else:
        comments, listing = spark.read.parquet(args.comments), spark.read.parquet(args.listing)
    cfg = replace(build.BuildConfig(), community=args.community, scope=args.scope, shards=args.shards,
                  target=args.target, min_score=args.min_score, seed=args.seed, val_fraction=args.val_fraction)
    result = build.build_pair_dataset(comments, listing, args.out, cfg)
    return {"path": result.path, **result.counts}


def _prepare(args: argparse.Namespace) -> dict:
    spark = build_session(app_name="pairmill-prepare")
    with open(args.system_prompt, encoding="utf-8", newline="") as f:
        prompt = f.read()
    prompts = spark.createDataFrame([(0, training.TRAINING_PROMPT, prompt)], "prompt_id bigint, name string, text string")
    folder = pair_files.latest_build(spark, args.pairs)
    lines = pair_files.read_jsonl_lines(spark, f"{folder}/split=*/*.json")
    split = pair_files.build_split("file")
    examples = training.prepare_examples(lines, prompts, max_len=args.max_len, epochs=args.epochs,
                                         batch=args.batch, accumulation=args.accumulation, seed=args.seed, split=split)
    examples.write.mode("errorifexists").parquet(f"{args.out}/train")
    validation = training.capped_examples(lines, prompts, "val", max_len=args.max_len, split=split)
    validation.drop("text_key").write.mode("errorifexists").parquet(f"{args.out}/val")
    row = spark.read.parquet(f"{args.out}/train").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("truncated").alias("cut")).first()
    return {"path": args.out, "n_examples": row["n"], "n_truncated": row["cut"],
            "n_validation": spark.read.parquet(f"{args.out}/val").count()}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="pairmill", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    b = sub.add_parser("build", help="mine, clean, deduplicate and split comment pairs into JSON lines")
    src = b.add_mutually_exclusive_group(required=True)
    src.add_argument("--dump", help="folder that holds the dump's own Parquet files, at any depth")
    src.add_argument("--tables", help="folder with comments.parquet and shards.parquet")
    src.add_argument("--comments", help="comments table (Parquet); needs --listing")
    b.add_argument("--listing", help="shard listing table (Parquet) with a path column")
    b.add_argument("--out", required=True, help="output folder; each build adds a new logged version")
    b.add_argument("--community", default=build.BuildConfig.community)
    b.add_argument("--scope", choices=["shard", "global"], default="shard")
    b.add_argument("--shards", type=int, default=None, help="first N shards (negative drops the last |N|)")
    b.add_argument("--target", type=int, default=0, help="stop after the shard reaching this many pairs; 0: all")
    b.add_argument("--min-score", type=int, default=build.BuildConfig.min_score)
    b.add_argument("--seed", type=int, default=build.BuildConfig.seed)
    b.add_argument("--val-fraction", type=float, default=build.BuildConfig.val_fraction)
    b.set_defaults(run=_build)

    t = sub.add_parser("prepare", help="tokenize, cap and batch the training pairs of a build")
    t.add_argument("--pairs", required=True, help="output folder of a build")
    t.add_argument("--system-prompt", required=True, help="text file holding the system prompt")
    t.add_argument("--out", required=True, help="new folder for the prepared examples (Parquet)")
    t.add_argument("--max-len", type=int, default=2048)
    t.add_argument("--epochs", type=int, default=1)
    t.add_argument("--batch", type=int, default=2)
    t.add_argument("--accumulation", type=int, default=8)
    t.add_argument("--seed", type=int, default=42)
    t.set_defaults(run=_prepare)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    if getattr(args, "comments", None) and not args.listing:
        parser().error("--comments needs --listing")
    print(json.dumps(args.run(args)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
