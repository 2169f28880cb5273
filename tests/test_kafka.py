"""Connection settings map to Spark's Kafka options and keep secrets out of logs."""

from __future__ import annotations

from tallyflow.sources.kafka import KafkaSettings, kafka_sink_options


def settings(**kw):
    # Made-up broker names and store passwords for the test.
    base = dict(
        brokers="broker-1:9093,broker-2:9093",
        group="txn-raw",
        security_protocol="SSL",
        truststore_location="/etc/kafka/trust.jks",
        truststore_password="made-up-trust-secret",
        keystore_location="/etc/kafka/key.jks",
        keystore_password="made-up-key-secret",
        key_password="made-up-pass",
    )
    base.update(kw)
    return KafkaSettings(**base)


def test_source_options_start_earliest_and_verify_hosts():
    opts = settings().source_options()
    assert opts["kafka.bootstrap.servers"] == "broker-1:9093,broker-2:9093"
    assert opts["subscribe"] == "transaction"
    assert opts["startingOffsets"] == "earliest"
    assert opts["groupIdPrefix"] == "txn-raw"
    assert opts["kafka.security.protocol"] == "SSL"
    assert "kafka.ssl.endpoint.identification.algorithm" not in opts


def test_hostname_check_can_be_turned_off_explicitly():
    opts = settings(verify_hostname=False).source_options()
    assert opts["kafka.ssl.endpoint.identification.algorithm"] == ""


def test_exact_group_id_when_acls_need_it():
    opts = settings(exact_group_id=True).source_options()
    assert opts["kafka.group.id"] == "txn-raw" and "groupIdPrefix" not in opts


def test_secrets_stay_out_of_repr_and_redacted_options():
    s = settings()
    text = repr(s)
    for secret in ("made-up-trust-secret", "made-up-key-secret", "made-up-pass"):
        assert secret not in text
        assert secret not in str(s.redacted(s.source_options()))
    assert s.source_options()["kafka.ssl.keystore.password"] == "made-up-key-secret"


def test_settings_from_environment(monkeypatch):
    monkeypatch.setenv("TALLYFLOW_KAFKA_BROKERS", "b:9092")
    monkeypatch.setenv("TALLYFLOW_KAFKA_VERIFY_HOSTNAME", "false")
    s = KafkaSettings.from_env()
    assert s.brokers == "b:9092" and not s.verify_hostname


def test_sink_options_name_the_topic():
    assert kafka_sink_options(settings(), "transaction.dlq")["topic"] == "transaction.dlq"
