"""Run a corpus job over a folder of tables, and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from salesflow.llm.embedding_dedup import embedding_near_dedup
from salesflow.llm.language_id import language_id
from salesflow.llm.line_dedup import line_dedup
from salesflow.llm.mixing import source_mixture
from salesflow.llm.pieces import sentencepiece_round_trip
from salesflow.llm.quality import quality_rules
from salesflow.llm.sharding import jump_hash_shards
from salesflow.llm.simhash import simhash_near_dedup
from salesflow.llm.token_files import token_id_files
from salesflow.manual import summary
from salesflow.session import build_session

_OUTPUT_OPTIONS = {"output_dir": {"required": True, "help": "new folder for the files"}}
_TOKENIZER_OPTIONS = {
    "tokenizer_dir": {"help": "folder of the tokenizers, by default TOKENIZER_DIR"}
}

# Maps each job to the argparse options for its keyword arguments.
JOBS = {
    language_id: {},
    quality_rules: {},
    line_dedup: {},
    simhash_near_dedup: {},
    embedding_near_dedup: {},
    source_mixture: {},
    jump_hash_shards: _OUTPUT_OPTIONS
    | {"shards": {"type": int, "help": "number of shards"}},
    sentencepiece_round_trip: _TOKENIZER_OPTIONS,
    token_id_files: _OUTPUT_OPTIONS | _TOKENIZER_OPTIONS,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m salesflow.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=summary(job), description=summary(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data", help="folder of the input tables")
        subparser.add_argument("result", help="new folder for the result")
        for name, spec in options.items():
            subparser.add_argument(
                f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **spec
            )

    args = vars(parser.parse_args(argv))
    job, data_dir, result_dir = (args.pop(name) for name in ("job", "data", "result"))
    job(build_session(), data_dir, **args).write.parquet(result_dir)


if __name__ == "__main__":
    main()
