"""Message moderation on Spark: decode topic archives, keep block lists and
a forbidden-word dictionary, drop blocked messages, mask forbidden words,
and publish moderated frames, in batch replays or as streams."""
