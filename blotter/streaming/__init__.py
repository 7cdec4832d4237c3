"""Incremental jobs over a landing folder of extract files.

Each job reads new files as a stream with the extract's explicit schema,
keeps its progress and state under a checkpoint folder, and publishes each
batch's result to a store folder keyed by batch id, compacted into a base
every few batches.  A batch that is replayed after a failure overwrites its
own folder, so a restart neither loses nor double-counts rows.  Nothing is dropped for arriving late: there
is no watermark, and the state kept is one row per output key (per
restaurant for new-restaurant counts).
"""
