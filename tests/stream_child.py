"""Runs the listing and day-count streams once in a fresh process, as a restarted job would."""

from __future__ import annotations

import sys

from marquee.session import build_session
from marquee.streaming import listing as SL


def main(base: str, src: str) -> None:
    spark = build_session("stream-child", master="local[2]", conf={
        "spark.sql.shuffle.partitions": "4", "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": f"{base}/ckptdir"})
    spark.sparkContext.setLogLevel("ERROR")
    SL.start_listing_stream(spark, src, f"{base}/raw", f"{base}/bronze", f"{base}/rejects", f"{base}/ckpt",
                            max_files_per_trigger=1).awaitTermination()
    SL.start_day_count_stream(spark, src, f"{base}/craw", f"{base}/counts", f"{base}/cckpt",
                              max_files_per_trigger=1).awaitTermination()
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1], sys.argv[2])
