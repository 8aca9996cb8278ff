"""The user-log forwarder as Structured Streaming operators."""

__all__ = [
]
