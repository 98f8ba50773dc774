"""Write one operator's report on a corpus."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketmile.llm.bpe import bpe_digests
from marketmile.llm.jaccard_join import near_duplicates
from marketmile.llm.mixing import source_mix
from marketmile.llm.neighbours import nearest_embeddings
from marketmile.llm.pii import personal_data_report
from marketmile.llm.ppm import document_scores
from marketmile.llm.quality import quality_report
from marketmile.llm.secret_scan import secret_report
from marketmile.llm.token_store import token_store_digests
from marketmile.session import build_session

REPORTS = (
    bpe_digests,
    document_scores,
    near_duplicates,
    nearest_embeddings,
    personal_data_report,
    quality_report,
    secret_report,
    source_mix,
    token_store_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report specified on the command line."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(prog="marketmile.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument("corpus", help="the folder that holds <table>.parquet")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    reports[options.report](spark, options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
