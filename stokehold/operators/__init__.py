"""DataFrame operators: file collections, named-table loads and edits, sheets, exports, search."""
