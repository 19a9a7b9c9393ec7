"""Column names shared by every operator."""

STOCK = "stock_id"
TIME = "time_id"
SEC = "seconds_in_bucket"
BUCKET = [STOCK, TIME]
TICK = [STOCK, TIME, SEC]

BOOK_PRICES = ["bid_price1", "ask_price1", "bid_price2", "ask_price2"]
BOOK_SIZES = ["bid_size1", "ask_size1", "bid_size2", "ask_size2"]
BOOK_VALUES = BOOK_PRICES + BOOK_SIZES
TRADE_VALUES = ["price", "size", "order_count"]

BUCKET_SECONDS = 600
WINDOW_SECONDS = 100
WINDOWS = BUCKET_SECONDS // WINDOW_SECONDS
