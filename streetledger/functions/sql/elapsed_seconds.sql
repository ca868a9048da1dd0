((epoch_us(closed_date) - epoch_us(created_date)) // 1000000)
