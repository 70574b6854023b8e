"""``python -m logtide.jobs <family> <job> --input ... --output ... --checkpoint ...``

Families: ``retail`` (fanout, store, join, affinity, json-fanout), ``trading``
(top5, ticker-table, session-news, session-enrich, alerts, alerts-stream, cogroup,
price-bars, holdings, wallclock), ``ingest`` (yelling, beer, beer-stream,
db-stock-counts), ``wire`` (decode, share-counts, audit, polls) and ``live`` (cogroup,
session-news, session-enrich, join, store, industry-totals).
"""

from __future__ import annotations

import sys

from logtide.jobs import ingest, live, retail, trading, wire

FAMILIES = {"retail": retail.main, "trading": trading.main, "ingest": ingest.main, "wire": wire.main,
            "live": live.main}


def main() -> None:
    family = sys.argv[1]
    FAMILIES[family](sys.argv[2:])


if __name__ == "__main__":
    main()
