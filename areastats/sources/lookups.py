"""Constant lookup tables published with the statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REGION_COLUMNS = ("Autonomous_community_code", "Autonomous_community_name", "Province_code", "Province_name")

# Spain's 52 provinces with their autonomous communities: community code and name,
# province code and name, in the statistics service's community order.
PROVINCES = (
    ("01", "Andalucía", "04", "Almería"),
    ("01", "Andalucía", "11", "Cádiz"),
    ("01", "Andalucía", "14", "Córdoba"),
    ("01", "Andalucía", "18", "Granada"),
    ("01", "Andalucía", "21", "Huelva"),
    ("01", "Andalucía", "23", "Jaén"),
    ("01", "Andalucía", "29", "Málaga"),
    ("01", "Andalucía", "41", "Sevilla"),
    ("02", "Aragón", "22", "Huesca"),
    ("02", "Aragón", "44", "Teruel"),
    ("02", "Aragón", "50", "Zaragoza"),
    ("03", "Asturias, Principado de", "33", "Asturias"),
    ("04", "Balears, Illes", "07", "Balears, Illes"),
    ("05", "Canarias", "35", "Palmas, Las"),
    ("05", "Canarias", "38", "Santa Cruz de Tenerife"),
    ("06", "Cantabria", "39", "Cantabria"),
    ("07", "Castilla y León", "05", "Ávila"),
    ("07", "Castilla y León", "09", "Burgos"),
    ("07", "Castilla y León", "24", "León"),
    ("07", "Castilla y León", "34", "Palencia"),
    ("07", "Castilla y León", "37", "Salamanca"),
    ("07", "Castilla y León", "40", "Segovia"),
    ("07", "Castilla y León", "42", "Soria"),
    ("07", "Castilla y León", "47", "Valladolid"),
    ("07", "Castilla y León", "49", "Zamora"),
    ("08", "Castilla-La Mancha", "02", "Albacete"),
    ("08", "Castilla-La Mancha", "13", "Ciudad Real"),
    ("08", "Castilla-La Mancha", "16", "Cuenca"),
    ("08", "Castilla-La Mancha", "19", "Guadalajara"),
    ("08", "Castilla-La Mancha", "45", "Toledo"),
    ("09", "Cataluña", "08", "Barcelona"),
    ("09", "Cataluña", "17", "Girona"),
    ("09", "Cataluña", "25", "Lleida"),
    ("09", "Cataluña", "43", "Tarragona"),
    ("10", "Comunitat Valenciana", "03", "Alicante/Alacant"),
    ("10", "Comunitat Valenciana", "12", "Castellón/Castelló"),
    ("10", "Comunitat Valenciana", "46", "Valencia/València"),
    ("11", "Extremadura", "06", "Badajoz"),
    ("11", "Extremadura", "10", "Cáceres"),
    ("12", "Galicia", "15", "Coruña, A"),
    ("12", "Galicia", "27", "Lugo"),
    ("12", "Galicia", "32", "Ourense"),
    ("12", "Galicia", "36", "Pontevedra"),
    ("13", "Madrid, Comunidad de", "28", "Madrid"),
    ("14", "Murcia, Región de", "30", "Murcia"),
    ("15", "Navarra, Comunidad Foral de", "31", "Navarra"),
    ("16", "País Vasco", "01", "Araba/Álava"),
    ("16", "País Vasco", "48", "Bizkaia"),
    ("16", "País Vasco", "20", "Gipuzkoa"),
    ("17", "Rioja, La", "26", "Rioja, La"),
    ("18", "Ceuta", "51", "Ceuta"),
    ("19", "Melilla", "52", "Melilla"),
)


def region_dimension(spark: SparkSession) -> DataFrame:
    """The 52 provinces with their community codes and names (codes as text)."""
    schema = ", ".join(f"{c} string" for c in REGION_COLUMNS)
    return spark.createDataFrame(list(PROVINCES), schema)


# English names of the spending classes of consumer prices, each starting with its
# four-digit code, in code order.
SPENDING_CLASSES = """
0111 Bread and cereals
0112 Meat
0113 Fish and seafood
0114 Milk, cheese and eggs
0115 Oils and fats
0116 Fruits
0117 Pulses and vegetables
0118 Sugar, jam, honey, chocolate and confectionery
0119 Other food products
0121 Coffee, tea and cocoa
0122 Mineral waters, soft drinks, fruit and vegetable juices
0211 Distilled beverages
0212 Wine
0213 Beer
0220 Tobacco
0312 Clothing
0313 Other articles of clothing and haberdashery
0314 Cleaning, repair and hire of clothing
0321 Footwear
0322 Repair and hire of footwear
0411 Renting of main dwelling
0412 Other rentals
0431 Materials for the maintenance and repair of the dwelling
0432 Services for the maintenance and repair of the dwelling
0441 Water supply
0442 Refuse collection
0443 Sewerage
0444 Other services related to housing
0451 Electricity
0452 Gas
0453 Liquid fuels
0511 Furniture and furnishings
0512 Carpets and other floor coverings
0520 Household textiles
0531 Major household appliances, electric or otherwise
0532 Small household appliances
0533 Repair of household appliances
0540 Glassware, tableware and household utensils
0551 Large tools and equipment
0552 Small tools and accessories
0561 Non-durable household goods
0562 Domestic and other household services
0611 Pharmaceutical products
0612 Other medical products
0613 Therapeutic appliances and equipment
0621 Medical services
0622 Dental services
0623 Paramedical services
0630 Hospital services
0711 Motor vehicles
0712 Motorcycles
0713 Bicycles
0721 Spare parts and accessories for personal vehicles
0722 Fuels and lubricants for personal vehicles
0723 Maintenance and repair of personal motor vehicles
0724 Other services relating to personal motor vehicles
0731 Passenger transport by rail
0732 Passenger transport by road
0733 Passenger transport by air
0734 Passenger transport by sea and inland waterways
0735 Combined passenger transport
0736 Other transport services
0810 Postal services
0820 Telephone and facsimile equipment
0830 Telephone and facsimile services
0911 Equipment for the reception, recording and reproduction of sound and images
0912 Photographic and cinematographic equipment and optical instruments
0913 Information processing equipment
0914 Image, sound and data media
0922 Musical instruments and major durables for indoor entertainment
0931 Games, toys and hobbies
0932 Equipment for sports, camping and outdoor recreation
0933 Gardening, plants and flowers
0934 Pets and related products
0935 Veterinary and other services for domestic animals
0941 Recreational and sporting services
0942 Cultural services
0951 Books
0952 Press
0954 Stationery and drawing materials
0960 Package tours
1010 Pre-primary and primary education
1020 Secondary education
1040 Higher education
1050 Education not defined by level
1111 Catering
1112 Canteens
1120 Accommodation services
1211 Hairdressing and beauty parlours
1212 Electrical appliances for personal care
1213 Other appliances, articles and products for personal care
1231 Jewellery, costume jewellery and watches
1232 Other personal effects
1240 Social protection
1252 Insurance related to housing
1253 Health-related insurance
1254 Transport related insurance
1255 Other insurance
1262 Other financial services
1270 Other services
""".strip().splitlines()
