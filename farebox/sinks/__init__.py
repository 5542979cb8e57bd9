"""Writers: lake folders, catalog tables and JDBC tables."""
