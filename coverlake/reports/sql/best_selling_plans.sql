SELECT row_number() OVER (ORDER BY contracts DESC, plano_nome, operadora_nome, segmentacao)::INT
    AS sales_rank, *
FROM product_sales
QUALIFY sales_rank <= 10
