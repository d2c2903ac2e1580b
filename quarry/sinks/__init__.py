"""Writers: files, catalog tables and topics."""
