"""Turn a raw text corpus into training data: filter, deduplicate, decontaminate, mix, shard and archive it."""
