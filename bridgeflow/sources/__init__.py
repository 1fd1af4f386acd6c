"""Table readers, stored tables with keyed upserts, and the proof JSON dataset."""
