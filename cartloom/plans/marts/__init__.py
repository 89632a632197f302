"""Order facts, daily facts and the date dimension."""
