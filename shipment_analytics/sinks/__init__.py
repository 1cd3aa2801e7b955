"""Writers: warehouse layouts, mart files, exports and the search index."""
