"""Jobs: compositions of operators over a data folder, one function per report or table."""
