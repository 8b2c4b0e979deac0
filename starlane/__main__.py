"""Command line for the batch jobs: ``python -m starlane routes|convert|feed-routes ...``.

Run it with ``spark-submit`` on a cluster, or with plain ``python`` for a
local session. ``spark.checkpoint.dir`` must name a folder every executor can
reach; ``--checkpoint-dir`` sets it when the cluster does not.
"""

from __future__ import annotations

import argparse

from starlane.plans import jobs
from starlane.plans import routes as route_plan
from starlane.operators.systems import DEFAULT_BLACKLIST
from starlane.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="starlane", description="Trade-route analytics on Spark")
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    p.add_argument("--checkpoint-dir", default=None, help="shared folder for lineage cuts and stream state")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("routes", help="rank best routes from the System and SC exports")
    r.add_argument("system_csv")
    r.add_argument("sc_csv")
    r.add_argument("routes_out")
    r.add_argument("quarantine_out")
    r.add_argument("--system-header", default=None, help="one-line header file naming the System columns")
    r.add_argument("--sc-header", default=None, help="one-line header file naming the SC columns")
    r.add_argument("--max-jump", type=float, default=route_plan.DEFAULT_MAX_JUMP)
    r.add_argument("--current-system", default=None)
    r.add_argument("--search-radius", type=float, default=route_plan.DEFAULT_SEARCH_RADIUS)
    r.add_argument("--blacklist", nargs="*", default=list(DEFAULT_BLACKLIST))

    c = sub.add_parser("convert", help="flatten the JSON feeds into the System and SC exports")
    c.add_argument("systems_json")
    c.add_argument("stations_json")
    c.add_argument("commodities_json")
    c.add_argument("system_out")
    c.add_argument("sc_out")
    c.add_argument("--json-lines", action="store_true", help="feeds are JSON Lines, not whole-file arrays")

    f = sub.add_parser("feed-routes", help="rank best routes straight from the JSON feeds")
    f.add_argument("systems_json")
    f.add_argument("stations_json")
    f.add_argument("commodities_json")
    f.add_argument("routes_out")
    f.add_argument("--max-jump", type=float, default=route_plan.DEFAULT_MAX_JUMP)
    f.add_argument("--blacklist", nargs="*", default=list(DEFAULT_BLACKLIST))
    f.add_argument("--json-lines", action="store_true")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    if args.command == "routes":
        out = jobs.route_search_job(
            spark, args.system_csv, args.sc_csv, args.routes_out, args.quarantine_out,
            args.system_header, args.sc_header, args.max_jump, args.current_system,
            args.search_radius, args.blacklist)
        out.routes.orderBy("rank").show(route_plan.DEFAULT_TOP, truncate=False)
    elif args.command == "convert":
        jobs.convert_feeds_job(spark, args.systems_json, args.stations_json, args.commodities_json,
                               args.system_out, args.sc_out, whole_file=not args.json_lines)
    else:
        routes = jobs.routes_from_feeds_job(
            spark, args.systems_json, args.stations_json, args.commodities_json, args.routes_out,
            args.max_jump, args.blacklist, whole_file=not args.json_lines)
        routes.orderBy("rank").show(route_plan.DEFAULT_TOP, truncate=False)


if __name__ == "__main__":
    main()
