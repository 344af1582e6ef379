"""Test recovery of quarantined records using synthetic payloads."""

from clicktide import cli
from clicktide.jobs import recovery
from clicktide.streaming.landing import start_landing
from tests.support import Event, StreamHarness, rows, mark_incomplete

EXPECTED_OUTCOMES = {
    Event("a", 1).payload(): ("landed", "a", 1, None),
    '{"userId":"b","device":{"os":["x",1.50]},"timestamp":"7"}': (
        "recovered",
        "b",
        7,
        None,
    ),
    '{"extra":{"userId":[]},"userId":3,"unparsed":"x"}': ("recovered", "3", 0, None),
    '{"USERID":"c"}': ("quarantined", None, None, "no_user"),
    '{"userId":"d","pageId":[],"x":1}': ("quarantined", None, None, "bad_value"),
    '{"userId":"e","x":[1,}': ("quarantined", None, None, "not_object"),
    None: ("quarantined", None, None, "not_object"),
}


def test_recovery_tolerates_only_unknown_fields_and_is_idempotent(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    output_dir = tmp_path / "tables"
    harness.deliver(*EXPECTED_OUTCOMES)
    harness.run(start_landing)

    def run_recovery() -> list[tuple]:
        cli.main(
            ["recover", "--landed", harness.job.output, "--output", str(output_dir)]
        )
        statuses = recovery.get_record_statuses(spark, str(output_dir))
        return rows(
            statuses, "arrival_seq", "status", "user_id", "event_time_ms", "reason"
        )

    expected = [
        (seq, *outcome) for seq, outcome in enumerate(EXPECTED_OUTCOMES.values())
    ]
    assert run_recovery() == expected
    mark_incomplete(max(output_dir.glob("quarantine/versions-*")))
    assert run_recovery() == expected
    assert run_recovery() == expected
