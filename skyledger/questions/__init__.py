"""Rule-based parsing and answering of plain-English questions."""
