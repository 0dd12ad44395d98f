"""Writers: Turtle part files and HTML pages."""
