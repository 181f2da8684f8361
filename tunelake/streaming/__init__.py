"""Tables updated incrementally from event streams. Late events are always processed, never dropped by a watermark."""
