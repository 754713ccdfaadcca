"""Tests for the monthly report job and its outputs. Owners, addresses and commentary are synthetic."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from xml.etree import ElementTree

import pytest

from staylytics.operators import commentary
from staylytics.plans.monthly_report import (
    REISSUED_OUTBOX,
    ReportOptions,
    build_pack_with_commentary,
    find_report,
    run_monthly_reports,
    reissue_reports,
)
from staylytics.queries import reports as queries
from staylytics.sources.exports import ExportSource
from staylytics.sources.warehouse import Warehouse
from tests.builders import (
    TODAY,
    make_expense,
    utc_timestamp,
    make_property,
    make_reservation,
    make_unit,
    write_tables,
)
from tests.compare import collect_by_key, records, run_sql_file, values

OPTIONS = ReportOptions(TODAY, "https://portal.example")
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
MONTH_PARTITIONED_TABLES = ("owner_reports", "monthly_reports")
SVG_NAMESPACE = "{http://www.w3.org/2000/svg}"


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory) -> ExportSource:
    def make_reply(reply_id: int, text: str, error: str | None = None) -> dict:
        time_fields = {"month": FEBRUARY, "received_at": "2025-03-01 06:00:00"}
        return {
            "reply_id": reply_id,
            "property_id": "p1",
            "reply_text": text,
            "error_message": error,
        } | time_fields

    data_dir = write_tables(
        tmp_path_factory.mktemp("reports"),
        rental_properties=[
            make_property("p1", name="Sea & <Sky> 100%", owner_name="\tAnn\tLee"),
            make_property("refunded", owner_name=" ", currency="CHF"),
            make_property("idle"),
            make_property("no fee", mgmt_fee_pct=None),
            make_property("closed", active=False),
        ],
        rental_units=[make_unit("u1")],
        reservations=[
            make_reservation("2025-01-30", "2025-02-03", 4000, source="<b>vrbo"),
            make_reservation("2025-02-10", "2025-02-11", None, source="agoda"),
            make_reservation("2024-06-01", "2024-06-02", None),
            *(
                make_reservation(
                    "2025-02-10", "2025-02-11", -50, property_id=property_id
                )
                for property_id in ("refunded", "no fee", "closed")
            ),
        ],
        expenses=[make_expense(FEBRUARY, "maintenance", -10)],
        monthly_reports=[
            {
                "id": "old",
                "property_id": "p1",
                "month": FEBRUARY,
                "emailed_to": "former@owners.example",
            },
            {
                "id": "kept",
                "property_id": "idle",
                "month": FEBRUARY,
                "emailed_to": "idle@owners.example",
            },
        ],
        commentary_replies=[
            make_reply(1, "Draft."),
            make_reply(2, "\n First <i>.\n\nSecond.\t"),
            make_reply(3, "Cut o", "timeout"),
        ],
    )
    return ExportSource(spark, data_dir)


@pytest.fixture(scope="module")
def run(spark, seed, tmp_path_factory) -> tuple[Warehouse, list[tuple]]:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("reported")), seed)
    return warehouse, values(
        run_monthly_reports(warehouse, replace(OPTIONS, export_files=True)).drop(
            "month"
        )
    )


def test_failed_property_does_not_block_other_reports(run):
    assert run[1] == [
        ("idle", "skipped", None, None, None, None),
        ("no fee", "failed", None, None, None, None),
        ("p1", "produced", "p1@owners.example", "p1/2025-02", 2000, 1610),
        (
            "refunded",
            "produced",
            "refunded@owners.example",
            "refunded/2025-02",
            -50,
            -40,
        ),
    ]


def test_stored_record_is_formatted_for_display(run):
    [path] = Path(run[0].folders("report_exports/2025-02")[0]).glob(
        "property=p1/*.json"
    )
    [stored] = records(find_report(run[0], "p1/2025-02"))
    record = json.loads(path.read_text(encoding="utf-8"))
    assert json.loads(stored["record"]) == record
    assert (record["property_id"], record["report_key"]) == ("p1", "p1/2025-02")
    assert [
        (card["value"], card["mom"], card.get("mom_direction"), card["yoy"])
        for card in record["cards"]
    ] == [
        ("£2,000.00", "+0.0%", "pos", "—"),
        ("10.7%", "+66.1%", "pos", "—"),
        ("£666.67", "-33.3%", "neg", "—"),
        ("£71.43", "+10.7%", None, "—"),
        ("2", "+100.0%", None, "—"),
        ("1.0", "4.0", None, "—"),
    ]
    assert [(line["label"], line["text"]) for line in record["statement"][4:]] == [
        ("Maintenance", "£10.00"),
        ("Management Fee (20.0%)", "£-400.00"),
        ("Net Profit for Owner", "£1,610.00"),
    ]
    assert [tuple(point.values()) for point in record["revenue_series"]] == [
        ("Jun 24", 0),
        ("Jan 25", 2000),
        ("Feb 25", 2000),
    ]
    assert [point["value"] for point in record["occupancy_series"]] == [3.3, 6.5, 10.7]
    assert [(source["source"], source["text"]) for source in record["sources"]] == [
        ("<b>vrbo", "£2,000.00"),
        ("agoda", "—"),
    ]
    assert record["paragraphs"] == ["First <i>.", "Second."]


def test_document_is_well_formed_and_escapes_user_input(run):
    document = ElementTree.fromstring(
        find_report(run[0], "p1/2025-02").first()["document"]
    )
    kpi_section, trend_section, commentary_section = document.findall("body/section")
    assert kpi_section.findtext("h1") == "Sea & <Sky> 100%"
    assert len(kpi_section.findall("div/div")) == 6
    assert trend_section.findtext("table/tr[2]/td") == "<b>vrbo"
    assert [paragraph.text for paragraph in commentary_section.findall("p")] == [
        "First <i>.",
        "Second.",
    ]
    y_coords = [
        float(point.get("cy"))
        for point in trend_section.find(f"{SVG_NAMESPACE}svg").findall(
            f"{SVG_NAMESPACE}circle"
        )
    ]
    assert y_coords[0] > y_coords[1] == y_coords[2] > 0


def test_outbox_has_one_message_per_report(run):
    outbox = collect_by_key(run[0].read("outbox/2025-02"), "property_id")
    assert {
        property_id: message["greeting"] for property_id, message in outbox.items()
    } == {"p1": "Hi Ann,", "refunded": "Hi there,"}
    message = outbox["p1"]
    assert message["subject"] == "Sea & <Sky> 100% — February 2025 Owner Report"
    assert message["attachment_name"] == "Sea_&_<Sky>_100%_February_2025.pdf"
    assert message["body"].startswith("Hi Ann,")
    assert all(
        part in message["body"]
        for part in ("February 2025", "Sea & <Sky> 100%", OPTIONS.portal_url)
    )


def test_only_produced_reports_are_audited(run):
    audit = collect_by_key(run[0].read("monthly_reports"), "property_id")
    assert (
        audit.keys() == {"p1", "refunded", "idle"}
        and audit["idle"]["emailed_at"] is None
    )
    row = audit["p1"]
    assert (row["id"], row["emailed_to"], row["ai_commentary"]) == (
        "old",
        "p1@owners.example",
        "First <i>.\n\nSecond.",
    )
    assert "p1/2025-02" in row["pdf_url"] and row["emailed_at"] is not None


def test_recipients_are_overridden_in_test_mode_and_rerun_overwrites_only_its_month(
    seed, open_warehouse
):
    test_options = replace(
        OPTIONS,
        month_override="2025-01",
        test_mode=True,
        test_recipient="check@ops.example",
    )
    run_monthly_reports(open_warehouse(seed), test_options)
    assert (
        values(open_warehouse().read("outbox/2025-01"), "recipient")
        == [("check@ops.example",)] * 3
    )

    run_monthly_reports(open_warehouse(seed), OPTIONS)
    february_files = [
        open_warehouse().read(name, ["2025-02-01"]).inputFiles()
        for name in MONTH_PARTITIONED_TABLES
    ]
    run_monthly_reports(open_warehouse(seed), replace(test_options, test_mode=False))
    warehouse = open_warehouse()
    assert values(warehouse.read("outbox/2025-01"), "recipient") == [
        ("p1@owners.example",)
    ]
    keys = values(
        warehouse.read("outbox/2025-01").union(warehouse.read("outbox/2025-02")),
        "report_key",
    )
    assert values(warehouse.read("owner_reports"), "report_key") == keys
    assert [find_report(warehouse, key).count() for [key] in keys] == [1, 1, 1]
    assert [
        warehouse.read(name, ["2025-02-01"]).inputFiles()
        for name in MONTH_PARTITIONED_TABLES
    ] == february_files
    assert (
        len(collect_by_key(warehouse.read("monthly_reports"), "property_id", "month"))
        == 6
    )


def test_reissue_writes_stale_months_once_and_preserves_other_partitions(
    seed, open_warehouse
):
    run_monthly_reports(open_warehouse(seed), OPTIONS)
    february_folders = open_warehouse().folders("owner_reports")
    for expected in ([("p1/2025-01", "missing", 2000, 2)], []):
        outcomes = reissue_reports(open_warehouse(seed), TODAY, OPTIONS.portal_url)
        reissued = outcomes.filter("outcome = 'produced'")
        assert (
            values(reissued, "report_key", "state", "gross_revenue", "trend_months")
            == expected
        )
        assert values(
            outcomes.filter("outcome = 'failed'"), "property_id", "month"
        ) == [("no fee", FEBRUARY)]
    warehouse = open_warehouse()
    [message] = records(warehouse.read(REISSUED_OUTBOX))
    [report] = records(find_report(warehouse, message["report_key"]))
    assert (
        "January 2025" in message["subject"]
        and json.loads(report["record"])["month_label"] == "January 2025"
    )
    assert set(february_folders) < set(warehouse.folders("owner_reports"))
    assert (
        len(collect_by_key(warehouse.read("monthly_reports"), "property_id", "month"))
        == 4
    )


@pytest.mark.parametrize(
    "mistake",
    [
        {"test_mode": True},
        {"month_override": "2025-13"},
        {"month_override": "2025-02-01"},
    ],
)
def test_invalid_options_are_rejected(mistake):
    with pytest.raises(ValueError):
        replace(OPTIONS, **mistake)


def test_model_is_called_only_for_missing_commentary(seed):
    options = replace(
        OPTIONS, model=lambda instructions, digest: f" About {digest.splitlines()[0]}\n"
    )
    pack = build_pack_with_commentary(seed, options).filter("outcome = 'produced'")
    assert values(pack, "commentary") == [
        ("About Property: House refunded,",),
        ("First <i>.\n\nSecond.",),
    ]


def test_model_errors_are_retried_then_recorded(spark):
    def flaky_model(instructions: str, digest: str, seen_digests: set = set()) -> str:
        if digest == "broken" or digest not in seen_digests:
            seen_digests.add(digest)
            raise TimeoutError("no answer")
        return "Fine."

    digests = spark.sql(
        "SELECT digest AS property_id, DATE '2025-02-01' AS month, digest FROM VALUES 'slow', 'broken' t(digest)"
    )
    replies = commentary.generate_commentary(
        digests, flaky_model, utc_timestamp("2025-03-01 06:00"), pause=0
    )
    assert values(replies, "property_id", "reply_text", "error_message") == [
        ("broken", None, "TimeoutError: no answer"),
        ("slow", "Fine.", None),
    ]


def test_template_commentary_includes_digest_revenue(spark, sample_dir):
    commentary_by_property = collect_by_key(
        queries.template_commentary(spark, sample_dir), "property_id"
    )
    digests = run_sql_file(sample_dir, "commentary_inputs")
    assert len(commentary_by_property) == len(digests) > 0
    for row in digests:
        commentary_row = commentary_by_property[row["property_id"]]
        revenue = row["digest"].split("\nRevenue | ")[1].split(" | ")[0]
        assert revenue in commentary_row["commentary"]
        assert len(commentary_row["commentary"].split("\n\n")) == 3


def test_sample_documents_match_report_metrics(spark, sample_dir):
    documents = collect_by_key(
        queries.render_report_documents(spark, sample_dir), "property_id"
    )
    reports = run_sql_file(sample_dir, "owner_report")
    assert len(documents) == len(reports) > 0
    for report in reports:
        document = ElementTree.fromstring(documents[report["property_id"]]["document"])
        assert document.findtext("head/title") == report["title"]
        assert [element.text for element in document.iter("strong")] == list(
            report.values()
        )[2:8]


def test_sample_outbox_recipients_match_report_candidates(spark, sample_dir):
    expected = sorted(
        (row["property_id"], row["recipient"])
        for row in run_sql_file(sample_dir, "report_candidates")
    )
    assert (
        values(queries.delivery_outbox(spark, sample_dir), "property_id", "recipient")
        == expected
    )


def test_sample_audit_snapshots_match_monthly_kpis_and_pnl(spark, sample_dir):
    def load_february_rows(query_name: str) -> dict:
        return {
            row.pop("property_id"): row
            for row in run_sql_file(sample_dir, query_name)
            if row.pop("month") == FEBRUARY
        }

    kpis = load_february_rows("monthly_kpis")
    pnl = load_february_rows("owner_pnl")
    candidates = load_february_rows("report_candidates")
    audit = records(queries.upsert_report_audit(spark, sample_dir))
    upserted_snapshots = {
        row["property_id"]: json.loads(row["kpis_snapshot"])
        for row in audit
        if row["action"] != "keep"
    }
    assert upserted_snapshots.keys() == candidates.keys() and len(
        {row["id"] for row in audit}
    ) == len(audit)
    for property_id, snapshot in upserted_snapshots.items():
        assert (
            snapshot.keys() == {"kpis", "pnl", "alos"}
            and snapshot["pnl"].pop("mgmt_fee_pct") is not None
        )
        assert snapshot["kpis"] == pytest.approx(kpis[property_id])
        assert snapshot["pnl"] == {
            name: float(amount) for name, amount in pnl[property_id].items()
        }
