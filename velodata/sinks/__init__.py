"""Writers: the trip lake, numbered table versions, the snapshot store and keyed message sinks."""
