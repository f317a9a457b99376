"""Which job fills which table, against a walk through the definitions one by one."""

from __future__ import annotations

from xml.etree import ElementTree

from tidemart.plans import feeds
from tidemart.plans.feeds import records

HERE = "${Internal.Entry.Current.Directory}"


def text(node, *names):
    for name in names:
        node = None if node is None else node.find(name)
    return None if node is None else node.text


def walked(definitions, schedule):
    """definitions: [(kind, xml)]; the rows by following each scheduled job alone."""
    jobs, transformations = {}, {}
    for kind, xml in definitions:
        root = ElementTree.fromstring(xml)
        info = root if kind == "job" else root.find("info")
        (jobs if kind == "job" else transformations)[text(info, "name"), text(info, "directory")] = root
    out = []
    for name, directory, cron in schedule:
        run, waiting, used = set(), [(name, directory)], set()
        while waiting:
            job = waiting.pop()
            if job in run or job not in jobs:
                continue
            run.add(job)
            off = {text(h, "to") for h in jobs[job].iterfind("hops/hop") if text(h, "enabled") == "N"}
            for e in jobs[job].iterfind("entries/entry"):
                if text(e, "name") not in off:
                    place = (text(e, "directory") or "").replace(HERE, job[1])
                    if text(e, "type") == "JOB":
                        waiting.append((text(e, "jobname"), place))
                    elif text(e, "type") == "TRANS":
                        used.add((text(e, "transname"), place))
        tables = {}
        for key in used & set(transformations):
            root = transformations[key]
            at = {text(c, "name"): (text(c, "server"), text(c, "database")) for c in root.iterfind("connection")}
            off = {text(h, "from") for h in root.iterfind("order/hop") if text(h, "enabled") == "N"}
            steps = list(root.iterfind("step"))
            sources = {"/".join(at[text(s, "connection")]) for s in steps if text(s, "type") == "TableInput" and text(s, "name") not in off}
            for s in steps:
                if text(s, "type") in ("TableOutput", "InsertUpdate"):
                    where = s if text(s, "type") == "TableOutput" else s.find("lookup")
                    row = tables.setdefault((*at[text(s, "connection")], text(where, "schema"), text(where, "table")), [set(), False, set()])
                    row[0].add(key)
                    row[1] |= text(s, "type") == "TableOutput" and text(s, "truncate") == "Y"
                    row[2] |= sources
        out += [(name, directory, cron, *t, len(n), wiped, sorted(sources)) for t, (n, wiped, sources) in tables.items()]
    return sorted(out, key=str)


def test_schedule_of_all_definitions(spark, mid_dir):
    definitions = [(r["kind"], r["xml"]) for r in records(spark, mid_dir, "payload_feed", "etl_definition").collect()]
    schedule = {(r["job_name"], r["job_directory"], r["cron"]) for r in records(spark, mid_dir, "payload_feed", "etl_schedule").collect()}
    got = feeds.table_refresh_schedule(spark, mid_dir).collect()
    assert got and sorted(map(tuple, got), key=str) == walked(definitions, schedule)


def job(name, *entries, off=()):
    """A made-up job; entries are (type, name called)."""
    inside = "".join(f"<entry><name>{called}</name><type>{kind}</type><{tag}>{called}</{tag}><directory>{HERE}</directory></entry>"
                     for kind, called in entries for tag in ["jobname" if kind == "JOB" else "transname"])
    hops = "".join(f"<hop><from>START</from><to>{called}</to><enabled>{'N' if called in off else 'Y'}</enabled></hop>" for _, called in entries)
    return f"<job><name>{name}</name><directory>/d</directory><entries>{inside}</entries><hops>{hops}</hops></job>"


def load(name, table):
    return (f"<transformation><info><name>{name}</name><directory>/d</directory></info>"
            "<connection><name>w</name><type>X</type><server>s</server><database>b</database></connection>"
            f"<step><name>o</name><type>TableOutput</type><connection>w</connection><schema>m</schema><table>{table}</table></step></transformation>")
