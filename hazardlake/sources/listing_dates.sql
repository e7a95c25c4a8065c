SELECT start_row, listed_on FROM dates
