"""Tests for location lists, topics, session configuration and the shared folder."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from barolake import schemas
from barolake.audits.delivery import audit_offsets
from barolake.frames import materialize
from barolake.operators.events import to_bronze
from barolake.session import SHARED_FOLDER_KEY, configure, get_shared_folder
from barolake.sources.dataset import Dataset
from barolake.sources.locations import load_locations
from barolake.sources.topics import FolderTopic, open_topic
from tests.building import create_df, message
from tests.comparing import collect_sorted_rows

SERVERS = {"kafka.bootstrap.servers": "one:9092,two:9092"}
SECURITY = {"kafka.security.protocol": "SSL"}


def test_yaml_locations_are_numbered_in_file_order(spark, tmp_path):
    path = tmp_path / "places.yaml"
    path.write_text(
        "cities:\n"
        "  - {name: tromso, display_name: Tromsø, latitude: 69.65, longitude: 19}\n"
        "  - {name: unplaced}\n",
        encoding="utf-8",
    )
    assert collect_sorted_rows(load_locations(spark, str(path))) == [
        (1, "tromso", "Tromsø", 69.65, 19.0),
        (2, "unplaced", None, None, None),
    ]


@pytest.mark.parametrize("text", ["", "cities: []", "towns: [{name: a}]"])
def test_empty_location_list_raises(spark, tmp_path, text):
    (tmp_path / "places.yaml").write_text(text)
    with pytest.raises(ValueError, match="is empty"):
        load_locations(spark, f"{tmp_path}/places.yaml")


def test_missing_location_list_or_lake_raises(spark, lake):
    with pytest.raises(FileNotFoundError):
        load_locations(spark, lake.locations)
    with pytest.raises(FileNotFoundError):
        Dataset(spark, f"{lake.root}/elsewhere")


@pytest.fixture
def broker(spark, monkeypatch):
    """Provide a fake Kafka connector that records each use and serves a single message."""
    connectors = []
    messages_df = create_df(spark, schemas.MESSAGE, [message(5, "text")])

    class Connector:
        def __init__(self, owner):
            self.owner = owner
            connectors.append(self)

        def format(self, name):
            assert name == "kafka"
            return self

        def options(self, **options):
            self.given = options
            return self

        def save(self):
            self.sent = [row.asDict() for row in self.owner.collect()]

        def load(self):
            records = messages_df.toDF(
                "key", "value", "topic", "partition", "offset", "timestamp"
            )
            return records.withColumn("timestampType", lit(0))

    def patch_connector(target_cls, attr_name):
        monkeypatch.setattr(target_cls, attr_name, property(Connector))

    topic = open_topic(spark, "kafka://one:9092,two:9092", kafka_options=SECURITY)
    return SimpleNamespace(
        topic=topic, stand_in=patch_connector, uses=connectors, held=messages_df
    )


def test_kafka_publish_sends_keys_and_values_with_acks_all(broker):
    broker.stand_in(type(broker.held), "write")
    broker.topic.publish(broker.held)
    (connector,) = broker.uses
    producer_options = {
        "topic": "weather.raw",
        "kafka.acks": "all",
        "kafka.client.id": "barolake-ingest",
    }
    assert connector.given == SERVERS | SECURITY | producer_options
    assert connector.sent == [{"key": b"a", "value": b"text"}]


@pytest.mark.parametrize(
    ("method", "reader"), [("read", "read"), ("subscribe", "readStream")]
)
def test_kafka_reads_start_from_earliest_offset(spark, broker, method, reader):
    broker.stand_in(type(spark), reader)
    received_df = getattr(broker.topic, method)()
    (connector,) = broker.uses
    consumer_options = (
        SERVERS | SECURITY | {"subscribe": "weather.raw", "startingOffsets": "earliest"}
    )
    assert consumer_options.items() <= connector.given.items()
    assert received_df.schema == schemas.MESSAGE and collect_sorted_rows(
        received_df
    ) == collect_sorted_rows(broker.held)


def test_offset_audit_skips_gap_detection_for_folder_topic(spark, lake):
    messages = [message(i * 10**15, "text") for i in range(50)]
    topic = open_topic(spark, lake.messages)
    topic.publish(
        create_df(spark, schemas.MESSAGE, messages).withColumnRenamed(
            "msg_offset", "sequence"
        )
    )
    audit_df = audit_offsets(to_bronze(topic.read()), topic.read())
    assert collect_sorted_rows(audit_df, "landed_rows", "missing_offsets", "gaps") == [
        (50, None, None)
    ]
    assert FolderTopic(spark, lake.messages, "other").read().isEmpty()


def test_configure_sets_utc_and_preserves_existing_tuning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    configure(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={SHARED_FOLDER_KEY: "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match=SHARED_FOLDER_KEY):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
