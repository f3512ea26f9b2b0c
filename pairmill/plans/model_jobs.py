"""Token and model jobs, each runnable as ``job(spark, tables_dir)``.

markers added as special tokens. The model jobs take any model factory; run as jobs
over a folder of tables they use the Spark-fitted bigram model of
``pairmill.operators.bigram``, fitted on text the same tables hold, so the whole chain
runs before a fine-tuned model is available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmill.functions import chat
from pairmill.operators import bigram, bigram_loss, generation, tokens
from pairmill.operators import requests as req_ops
from pairmill.plans import training
from pairmill.session import fresh_dir
from pairmill.sources import pair_files
from pairmill.sources.tables import read_table

SPEC = tokens.TokenizerSpec()
#: End-of-sequence id of the stored generation outputs.
GENERATIONS_EOS = tokens.DEFAULT_EOS_ID
SEED = 42


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return training.training_texts(read_table(spark, root, "pair_lines"), read_table(spark, root, "system_prompts"))


def _generations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "generations")


def tokenize_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Token ids and lengths of every rendered training text."""
    return training.tokenize_texts(_texts(spark, root), SPEC).select(
        "file", "line_no", "split", "input_ids", "n_tokens")


def training_length_report(spark: SparkSession, root: str, max_len: int = tokens.DEFAULT_MAX_LEN) -> DataFrame:
    """Per split of the pair files: examples, tokens, examples over ``max_len`` and length quantiles.

    Sizes the training sequence limit: the share of examples the cap would cut, and
    approximate length quantiles (rank error at most n / 10,000) from one pass.
    """
    ids = training.tokenize_texts(_texts(spark, root), SPEC)
    qs = [0.5, 0.9, 0.99]
    return (ids.groupBy("split")
            .agg(F.count(F.lit(1)).alias("n_examples"), F.sum("n_tokens").alias("n_tokens"),
                 F.count_if(F.col("n_tokens") > max_len).alias("n_over_cap"),
                 F.percentile_approx("n_tokens", qs, 10_000).alias("_q"))
            .select("split", "n_examples", "n_tokens", "n_over_cap",
                    *[F.col("_q")[i].alias(f"p{int(q * 100)}_tokens") for i, q in enumerate(qs)]))


def cap_sequence_length(spark: SparkSession, root: str, max_len: int = tokens.DEFAULT_MAX_LEN) -> DataFrame:
    """Generation outputs cut to ``max_len`` ids, flagged when cut."""
    seqs = _generations(spark, root).where(F.col("output_ids").isNotNull())
    return tokens.cap_sequence_length(seqs.select("gen_id", F.col("output_ids").alias("ids")), "ids", max_len).select(
        "gen_id", "ids", "n_tokens", "truncated")


def assign_training_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every training-file example placed in epoch, position, micro-batch and step."""
    examples = pair_files.load_pair_lines(read_table(spark, root, "pair_lines")).where(
        F.col("file").endswith("/train.jsonl")).select("file", "line_no")
    return tokens.assign_training_batches(examples, ["file", "line_no"], epochs=1, batch=2, accumulation=8,
                                          seed=SEED).select("file", "line_no", "epoch", "position",
                                                            "micro_batch", "step")


def prepare_trainer_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Write both splits as tokenized examples with their order, and the invalid lines with their reason."""
    lines, out = read_table(spark, root, "pair_lines"), fresh_dir(spark, "trainer-inputs")
    pair_files.quarantine_pair_lines(lines).write.parquet(f"{out}/rejected")
    examples = training.trainer_inputs(lines, read_table(spark, root, "system_prompts"), seed=SEED, spec=SPEC)
    examples.write.partitionBy("split").parquet(f"{out}/examples")
    return spark.read.schema(examples.schema).parquet(f"{out}/examples").select(*examples.columns)


def prepare_training_examples(spark: SparkSession, root: str) -> DataFrame:
    """Tokenized, capped and batched training examples, written as Parquet for a trainer."""
    out = fresh_dir(spark, "training-examples")
    prepared = training.prepare_examples(read_table(spark, root, "pair_lines"),
                                         read_table(spark, root, "system_prompts"), spec=SPEC)
    prepared.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def extract_completion_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Generated ids after each output's prompt."""
    return tokens.extract_completion_tokens(_generations(spark, root), GENERATIONS_EOS).select(
        "gen_id", "request_id", "completion_ids", "n_new", "ends_with_eos")


def decode_completions(spark: SparkSession, root: str) -> DataFrame:
    """Reply text of each completion, special tokens and end-of-sequence ids skipped."""
    spec = tokens.TokenizerSpec(skip_ids=(GENERATIONS_EOS,))
    done = tokens.extract_completion_tokens(_generations(spark, root), GENERATIONS_EOS)
    return done.select("gen_id", "request_id", tokens.decode("completion_ids", spec).alias("text"))


def generation_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per stop reason: outputs, unusable outputs and completion lengths."""
    return tokens.generation_length_stats(_generations(spark, root), GENERATIONS_EOS)


# Generation and scoring with a model


def _eos_id() -> int:
    return tokens.load_tokenizer(SPEC).token_to_id(chat.CHATML.end.strip())


def _vocab_size() -> int:
    return tokens.load_tokenizer(SPEC).get_vocab_size()


def fit_dry_run_model(sequences: DataFrame, ids: str = "input_ids") -> bigram.BigramModelFactory:
    """Fit the bigram stand-in model on ``sequences`` and return its factory."""
    path = bigram.fit_bigram_counts(sequences, ids, fresh_dir(sequences.sparkSession, "bigram"))
    return bigram.BigramModelFactory(path, _vocab_size())


def _prompt_requests(spark: SparkSession, root: str) -> DataFrame:
    """Valid, deduplicated chat requests rendered and tokenized, with filled settings."""
    reqs = read_table(spark, root, "chat_requests")
    valid = req_ops.validate_requests(reqs).where(F.col("valid"))
    first = req_ops.dedup_request_retries(valid).select("request_id")
    msgs = req_ops.request_messages(valid.join(first, "request_id", "left_semi"),
                                    read_table(spark, root, "system_prompts"), "app")
    prompts = msgs.select("request_id", "temperature", "max_new_tokens",
                          chat.render(F.col("messages"), True).alias("prompt_text"))
    return prompts.withColumn("input_ids", tokens.tokenize("prompt_text", SPEC))


def generate_replies(spark: SparkSession, root: str) -> DataFrame:
    """Generate a continuation for every valid request with its own temperature and budget."""
    prompts = _prompt_requests(spark, root).checkpoint(eager=True)
    model = fit_dry_run_model(prompts)
    return generation.generate(prompts, model, _eos_id(), generation.DEFAULT_TOP_P, SEED)


def answer_chat_requests(spark: SparkSession, root: str) -> DataFrame:
    """One decoded reply per logical chat request."""
    out = generate_replies(spark, root)
    done = tokens.extract_completion_tokens(out, _eos_id())
    return done.select("request_id", tokens.decode("completion_ids", SPEC).alias("reply"),
                       "stop_reason", "n_new")


def evaluate_validation_loss(spark: SparkSession, root: str) -> DataFrame:
    """Next-token loss of each validation example, with the token-weighted mean over all of them."""
    ids = training.tokenize_texts(_texts(spark, root), SPEC).checkpoint(eager=True)
    model = fit_dry_run_model(ids.where(F.col("split") == "train"))
    scored = generation.score(ids.where(F.col("split") == "val"), model, ["file", "line_no"]).checkpoint(eager=True)
    total = scored.agg(F.sum("loss_sum").alias("l"), F.sum("n_predicted").alias("n")).first()
    mean = (total["l"] / total["n"]) if total["n"] else None
    return scored.select("file", "line_no", "loss_sum", "n_predicted",
                         (F.col("loss_sum") / F.col("n_predicted")).alias("loss"),
                         F.lit(mean).cast("double").alias("mean_loss"))


def answered_request_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Every logical request's chosen attempt with all its outputs and their usable completions."""
    generations = _generations(spark, root)
    usable = tokens.extract_completion_tokens(generations).select(F.col("gen_id").alias("_gen"), "completion_ids")
    outputs = generations.join(usable, F.col("gen_id") == F.col("_gen"), "left").select(
        "request_id", "gen_id", "finished_at", "stop_reason", "completion_ids")
    chosen = req_ops.dedup_request_retries(read_table(spark, root, "chat_requests")).select("session_id", "client_seq", "request_id")
    return chosen.join(outputs, "request_id", "left").select(
        "session_id", "client_seq", "request_id", "gen_id", "finished_at", "stop_reason", "completion_ids")


def bigram_validation_loss(spark: SparkSession, root: str) -> DataFrame:
    """Held-out loss of a word-pair model counted on the training texts, per validation text."""
    return bigram_loss.validation_loss(_texts(spark, root))
