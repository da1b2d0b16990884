"""Clean resale apartment listings and predict sale prices."""
