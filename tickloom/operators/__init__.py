"""DataFrame-to-DataFrame transformations.

The operators share three common schemas:

* *records* are broker messages: topic, partition_no, msg_offset, broker_ts, msg_key, msg_value;
* *ticks* are quoted prices: datetime_created and price, plus lsn to break timestamp ties;
* *changes* are CDC events: the creates, updates, deletes and snapshot reads of source rows.

The ``by`` argument lists the key columns that identify a price series. If it is empty, all ticks
form a single series.

Operators that reuse an intermediate result eagerly materialize it to shared storage (see
:func:`tickloom.sources.folders.materialize`), so calling one may trigger Spark jobs.
"""
