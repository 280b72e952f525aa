"""Producer job that publishes captured quote responses to a topic."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.functions.times import SECOND
from tickloom.operators.quotes import get_accepted_quotes
from tickloom.operators.ticks import encode_messages
from tickloom.sources.archives import Archive
from tickloom.sources.commits import Batch
from tickloom.sources.topics import Topic
from tickloom.streaming.queries import (
    Job,
    StreamingOutput,
    build_archive_output,
    for_each_batch,
)


@dataclass(frozen=True)
class PublishJob(Job):
    """Publishes one message per accepted response, keyed by symbol, and archives rejected responses.

    Attributes:
        responses: Streaming DataFrame of captured responses.
        rejects: Dead-letter archive for responses that contain no quote. These do not fail the job.
        checkpoint: Checkpoint directory that tracks which responses have been published.
    """

    responses: DataFrame
    topic: Topic
    rejects: Archive
    checkpoint: str
    every: timedelta = 5 * SECOND

    @classmethod
    def in_folder(
        cls, responses: DataFrame, topic: Topic, base_dir: str, **kwargs
    ) -> "PublishJob":
        """Create a job with the default reject archive and checkpoint paths under ``base_dir``."""
        reject_archive = Archive.failed_quotes(f"{base_dir}/rejected_quotes")
        return cls(
            responses,
            topic,
            reject_archive,
            f"{base_dir}/checkpoints/publish",
            **kwargs,
        )

    def outputs(self) -> list[StreamingOutput]:
        def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
            self.topic.publish(batch_df, sequence="response_id", batch=batch)

        messages = encode_messages(get_accepted_quotes(self.responses)).select(
            "response_id", "msg_key", "msg_value"
        )
        return [
            for_each_batch(messages, publish_batch, self.checkpoint, self.every),
            build_archive_output(self.responses, self.rejects, self.every),
        ]
