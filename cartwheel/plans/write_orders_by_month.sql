SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM current_orders
